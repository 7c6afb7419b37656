"""Byte-pair encoding and decoding with shared prefixes.

The distinct new words of a batch are walked in sorted order, which is a
depth-first walk of their trie. Every node holds the last token of its
prefix's encoding, and nothing else is needed: the tokens before it are the
encoding at the node where that token begins. Words with a common prefix thus
share the work for it. The token that ends a prefix is the one that is a
suffix of it and stays apart from the token before it when both are merged.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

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

WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
CACHE_WORDS = 300_000
HELD_WORDS = 500_000
TEXTS_AT_ONCE = 512


def merge_tokens(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Plain byte-pair merging: the lowest-ranked pair first, from the left."""
    symbols = list(symbols)
    while len(symbols) > 1:
        rank, at = min((ranks.get(pair, len(ranks)), i)
                       for i, pair in enumerate(zip(symbols, symbols[1:])))
        if rank == len(ranks):
            break
        symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
    return symbols


class TrieEncoder:
    """Encodes words whose last letter carries the word-end mark."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = vocabulary.ids
        self.ranks = {pair: i for i, pair in enumerate(vocabulary.merges)}
        self.letters = byte_letters()
        self.apart: dict[tuple[str, str], bool] = {}

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(WORD_END):
            body = token.removesuffix(WORD_END)
            return [*body[:-1], body[-1] + WORD_END]
        return list(token)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the letters of both tokens gives just these two.

        ``left`` is empty at the start of a word.
        """
        if len(self.apart) > 4 * CACHE_WORDS:
            self.apart.clear()
        merged = merge_tokens(self._symbols(left) + self._symbols(right), self.ranks)
        known = self.apart[left, right] = merged == ([left, right] if left else [right])
        return known

    def _last_token(self, prefix: str, last: list[str], end: str) -> str:
        """The last token of ``prefix + end``; ``last`` has those of all shorter prefixes.

        Just one suffix qualifies; most tokens are short, so short ones are tried first.
        """
        ids, apart = self.ids, self.apart
        for start in range(len(prefix) - 1, -1, -1):
            token = prefix[start:] + end
            if token in ids:
                known = apart.get((last[start], token))
                if known or (known is None and self._stay_apart(last[start], token)):
                    return token
        raise ValueError(f"no token ends {prefix!r}")

    def encode(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Tokens of each distinct word (given in byte letters), in sorted order."""
        path, last = "", [""]  # last[i]: last token of the first i letters
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word[:-1]):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for depth in range(shared + 1, len(word)):
                last.append(self._last_token(word[:depth], last, ""))
            path = word[:-1]
            token = self._last_token(word, last, WORD_END)
            tokens, left = [token], len(word) - (len(token) - len(WORD_END))
            while left:
                token = last[left]
                tokens.append(token)
                left -= len(token)
            yield word, tokens[::-1]


class BpeCodec:
    """Encodes whole texts to packed ids and decodes them again."""

    def __init__(self, vocabulary: Vocabulary):
        self.encoder = TrieEncoder(vocabulary)
        self.split = regex.compile(WORD)
        self.special = special_pattern(vocabulary.special)
        self.special_ids = vocabulary.special
        self.byte_letters = dict(enumerate(byte_letters()))
        self.tokens = {i: t for t, i in (vocabulary.ids | vocabulary.special).items()}
        self.token_list = np.array([self.tokens.get(i, "") for i in range(max(self.tokens) + 1)],
                                   dtype=object)
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> Iterator[list[str]]:
        """Lower-case words in order; a special string is a list of its own."""
        for part in self.special.split(text) if self.special else [text]:
            if part in self.special_ids:
                yield [part]
                continue
            for piece in pieces(part):
                if not piece.isascii():
                    # Letters are lowered one by one: no special form at a word's end.
                    piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
                yield self.split.findall(piece.lower())

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        new = {}
        for word in words:
            if word not in self.known:
                new[word.encode("utf-8").decode("latin-1").translate(self.byte_letters)] = word
        ids = self.encoder.ids
        for letters, tokens in self.encoder.encode(list(new)):
            self.known[new[letters]] = pack("<%dI" % len(tokens), *[ids[t] for t in tokens])
        for word, token_id in self.special_ids.items():
            self.known[word] = pack("<I", token_id)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        coded: list[list[bytes]] = [[] for _ in texts]
        pending: list[tuple[int, list[str]]] = []
        held = 0
        for i, text in enumerate(texts):
            for words in self._words(text):
                pending.append((i, words))
                held += len(words)
                if held > HELD_WORDS:
                    self._settle(pending, coded)
                    pending, held = [], 0
        self._settle(pending, coded)
        return [b"".join(parts) for parts in coded]

    def _settle(self, pending: list[tuple[int, list[str]]], coded: list[list[bytes]]) -> None:
        self._learn(set().union(*(words for _, words in pending)))
        for i, words in pending:
            coded[i].append(b"".join(map(self.known.__getitem__, words)))

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, one space between them."""
        return " ".join(self.token_list[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=1)
def _codec(spec: str) -> BpeCodec:
    """The codec of this worker process; later tasks go on with its known words."""
    return BpeCodec(parse_vocabulary(spec))


def _encode(spec):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                coded = codec.encode([t or "" for t in part.column(1).to_pylist()])
                decoded = pa.array(map(codec.decode, coded), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(coded, pa.binary()), decoded],
                    names=["doc_id", "token_ids", "decoded"])
    return run


def encode_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode each text and decode the ids again: doc_id, token_ids, decoded.

    ``token_ids`` is binary, four little-endian bytes per id, as training
    shards store them. The vocabulary in ``tokenizer_file`` lowers letters and
    drops white space; ``decoded`` has its tokens with a space between them.
    A NULL or empty text has no ids and decodes to an empty text. NULL ids and
    repeated rows pass through; an empty table gives no rows; other columns
    are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_encode(spec), "doc_id long, token_ids binary, decoded string")
