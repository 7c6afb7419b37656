"""Token counts of texts under a byte-level byte-pair vocabulary.

A batch's new pre-tokens are held as one ragged numpy array of symbols. In
every round each pre-token finds its pair of lowest rank, and all pre-tokens
merge theirs at once; the count is what survives when no pair has a rank.
Pre-tokens met before come from a bounded cache, so common words are merged
once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokenizer_file import (
    Vocabulary,
    byte_letters,
    parse_vocabulary,
    pieces,
    read_spec,
    special_pattern,
)

# The usual split of byte-level vocabularies: contractions, letters, digits
# and other signs, each with one space before it, then white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHE_WORDS = 400_000
HELD_WORDS = 500_000
TEXTS_AT_ONCE = 512
NO_RANK = np.iinfo(np.int32).max


class RankMerger:
    """Counts the symbols that byte-pair merging leaves of each pre-token."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self.first = np.array([ids[c] for c in byte_letters()], np.int64)
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in vocabulary.merges], np.int64)
        made = np.array([ids[a + b] for a, b in vocabulary.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks, self.made = pairs[order], order.astype(np.int32), made

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_RANK)

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each word; every word has at least one byte."""
        lengths = np.array([len(w) for w in words], np.int64)
        counts = np.zeros(len(words), np.int64)
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(symbols), NO_RANK, np.int32)  # of a symbol with its successor
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            if done.any():
                counts[word[starts[done]]] = sizes[done]
                keep = np.repeat(~done, sizes)
                symbols, word, rank = symbols[keep], word[keep], rank[keep]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(symbols):
                    break
            hit = rank == np.repeat(lowest, sizes)
            at = np.flatnonzero(hit)
            # In a run of equal symbols every other pair merges, from the left.
            run = np.r_[True, np.diff(at) > 1]
            at = at[(at - at[np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))]) % 2 == 0]
            symbols[at] = self.made[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            changed = moved[at]
            before = changed[changed > 0] - 1
            changed = np.concatenate([changed, before])
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return counts


class TokenCounter:
    """Counts tokens of whole texts; special strings in them count as one token."""

    def __init__(self, vocabulary: Vocabulary):
        self.merger = RankMerger(vocabulary)
        self.split = regex.compile(PRE_TOKEN)
        self.special = special_pattern(vocabulary.special)
        self.special_strings = vocabulary.special.keys()
        self.known: dict[str, int] = {}

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if new:
            counts = self.merger.count([w.encode("utf-8") for w in new])
            self.known.update(zip(new, counts.tolist()))

    def _parts(self, text: str) -> Iterator[str]:
        if self.special is None:
            yield text
        else:
            yield from self.special.split(text)

    def count(self, texts: list[str]) -> list[int]:
        totals = []
        pending: list[tuple[int, list[str]]] = []
        held = 0
        for i, text in enumerate(texts):
            totals.append(0)
            for part in self._parts(text):
                if part in self.special_strings:
                    totals[i] += 1
                    continue
                for piece in pieces(part):
                    words = self.split.findall(piece)
                    pending.append((i, words))
                    held += len(words)
                    if held > HELD_WORDS:
                        self._settle(pending, totals)
                        pending, held = [], 0
        self._settle(pending, totals)
        return totals

    def _settle(self, pending: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        self._learn(set().union(*(words for _, words in pending)))
        for i, words in pending:
            totals[i] += sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _worker_counter(spec: str) -> TokenCounter:
    """The counter of this worker process; later tasks go on with its known words."""
    return TokenCounter(parse_vocabulary(spec))


def _count(spec):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                counts = counter.count([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(counts, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens.

    Counts follow the vocabulary in ``tokenizer_file`` without begin or end
    tokens. A NULL text counts as empty: 0 bytes, 0 tokens. NULL ids and
    repeated rows pass through, one result row each; an empty table gives no
    rows; other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(_count(spec), "doc_id long, n_bytes long, n_tokens long")
