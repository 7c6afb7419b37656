"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row bind into
one vector: the product of theirs, each permuted by its place. A text is the
sum of its three-letter vectors, a language the sum over its texts, and a text
gets the language whose sum has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
TEXTS_AT_ONCE = 32
PIECE_CHARS = 1 << 17
GROUPS_AT_ONCE = 4096
UNKNOWN = "und"
BITS = 21  # of a code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The letter of each code point: 0 for all but letters, case ignored."""
    return np.array([ord(chr(code).lower()[0]) if chr(code).isalpha() else 0 for code in range(0x110000)], np.int64)


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A row of random +1 and -1 for each letter, always the same for one letter."""
    x = (letters.astype(np.uint64)[:, None] << np.uint64(8)) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    for _ in range(3):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return np.unpackbits(x.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _groups(text: str) -> Iterator[np.ndarray]:
    """Codes of all three-letter groups; other signs between words count as one gap."""
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[max(0, start - 2):start + PIECE_CHARS]
        found = _letters()[np.frombuffer(piece.encode("utf-32-le"), "<u4")]
        found = np.r_[0, found, 0]
        found = found[np.r_[True, (found[1:] != 0) | (found[:-1] != 0)]]
        codes = (found[:-2] << 2 * BITS) | (found[1:-1] << BITS) | found[2:]
        yield codes[found[1:-1] != 0]


def _add_groups(out: np.ndarray, codes: list[np.ndarray], owners: list[int]) -> None:
    """Add the vectors of all groups to their texts' rows, a bounded number of groups at a time."""
    known, place = np.unique(np.concatenate(codes), return_inverse=True)
    owner = np.repeat(owners, [len(c) for c in codes])
    counts = np.bincount(owner * len(known) + place, minlength=len(out) * len(known)).reshape(len(out), -1)
    for start in range(0, len(known), GROUPS_AT_ONCE):
        part = known[start:start + GROUPS_AT_ONCE]
        places = np.stack([part >> 2 * BITS, (part >> BITS) & ((1 << BITS) - 1), part & ((1 << BITS) - 1)])
        letters, row = np.unique(places, return_inverse=True)
        vectors = _letter_vectors(letters)
        first, second, third = row.reshape(places.shape)
        bound = np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]
        out += counts[:, start:start + GROUPS_AT_ONCE].astype(np.float32) @ bound.astype(np.float32)


def text_vectors(texts: list[str]) -> np.ndarray:
    """One row per text: the sum of its group vectors; zero if it has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    codes, owners, held = [], [], 0
    for owner, text in enumerate(texts):
        for found in _groups(text):
            codes.append(found)
            owners.append(owner)
            held += len(found)
            if held > PIECE_CHARS:
                _add_groups(out, codes, owners)
                codes, owners, held = [], [], 0
    if held:
        _add_groups(out, codes, owners)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(size == 0, 1, size)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and task: the sum of its texts' unit vectors."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            vectors = _unit(text_vectors(part.column(1).to_pylist()))
            for lang, vector in zip(part.column(0).to_pylist(), vectors):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(sums.keys(), pa.string()),
         pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
        names=["lang", "vector"])


def learn_profiles(docs: DataFrame, lang_col: str = "lang",
                   text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages and their unit vectors, from all rows with a text and a language.

    One vector per language reaches the driver; their number does not depend on
    the number of texts.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = (rows.mapInArrow(_bundle, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector").alias("at", "x"))
            .groupBy("lang", "at").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("v"))
            .select("lang", "v.x").orderBy("lang").collect())
    profiles = np.array([r["x"] for r in sums], np.float32).reshape(len(sums), DIMENSIONS)
    return [r["lang"] for r in sums], _unit(profiles)


def _predict(languages: list[str], profiles: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                vectors = text_vectors([t or "" for t in part.column(1).to_pylist()])
                empty = ~vectors.any(axis=1)
                near = _unit(vectors) @ profiles.T if languages else np.zeros((len(vectors), 1))
                best = near.argmax(axis=1)
                score = np.clip(near[np.arange(len(best)), best], 0, 1).astype(np.float64)
                names = [UNKNOWN if none or not languages else languages[i]
                         for none, i in zip(empty, best)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()),
                     pa.array(np.where(empty, 0.0, score))],
                    names=["doc_id", "lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, languages: list[str], profiles: np.ndarray,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score (the cosine, 0 to 1).

    A text that is NULL or has no letter gets ``und`` and 0; so does every text
    if no language was learned. Of equal cosines the first language in
    alphabetical order wins. NULL ids and repeated rows pass through.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_predict(languages, profiles),
                           "doc_id long, lang_pred string, score double")
