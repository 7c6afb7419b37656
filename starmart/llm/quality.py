"""Document quality from passages, with attention-based multiple-instance learning.

Labels exist for documents only. Every passage of a document is encoded, gated
attention learned from the labels says how much each passage matters, and the
weighted sum of the encodings is scored. A short run of junk in a long clean
document can so decide its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

PASSAGE_CHARS = 600
TEXTS_AT_ONCE = 256
PIECE_CHARS = PASSAGE_CHARS * 2000
SINGLE_SIGNS = ".,;:!?-'\"()|/$*#%&"
N_CLASSES = 8 + len(SINGLE_SIGNS)
N_FEATURES = N_CLASSES * N_CLASSES + 5
HIDDEN, GATES = 24, 12


def _sign_classes() -> np.ndarray:
    """Coarse classes of the code points below 0x250, and one for all others."""
    table = np.full(0x251, 7)
    for code in range(0x250):
        sign = chr(code)
        if sign in SINGLE_SIGNS:
            table[code] = 8 + SINGLE_SIGNS.index(sign)
        else:
            kinds = (sign == "\n", sign.isspace(), sign.islower(), sign.isupper(), sign.isdigit(),
                     sign.isalpha())
            table[code] = kinds.index(True) if any(kinds) else 6
    return table


SIGN_CLASS = _sign_classes()


def passage_features(text: str) -> np.ndarray:
    """One row per passage: frequencies of pairs of signs and word statistics."""
    parts = [_features(text[i:i + PIECE_CHARS]) for i in range(0, len(text) or 1, PIECE_CHARS)]
    return np.concatenate(parts)


def _features(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    n = max(1, -(-len(codes) // PASSAGE_CHARS))
    out = np.zeros((n, N_FEATURES), np.float32)
    if not len(codes):
        return out
    owner = np.arange(len(codes)) // PASSAGE_CHARS
    kind = SIGN_CLASS[np.minimum(codes, 0x250)]
    pairs = np.bincount(owner[1:] * N_CLASSES**2 + kind[:-1] * N_CLASSES + kind[1:],
                        minlength=n * N_CLASSES**2).reshape(n, -1)
    sizes = np.bincount(owner, minlength=n)
    out[:, :-5] = np.sqrt(pairs / sizes[:, None])
    # Words by a hash of their letters, to see how often they repeat.
    gap = kind <= 1
    starts = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    if len(starts):
        mixed = np.where(gap, 0, (codes + 1) * (codes + 0x9E3779B1))
        place = np.arange(len(codes))
        place[starts[0]:] -= np.repeat(starts, np.diff(np.r_[starts, len(codes)]))
        words = np.add.reduceat(mixed * (place % 61 + 3), starts)
        word_owner = owner[starts]
        count = np.maximum(np.bincount(word_owner, minlength=n), 1)
        order = np.lexsort((words, word_owner))
        fresh = np.r_[True, (np.diff(words[order]) != 0) | (np.diff(word_owner[order]) != 0)]
        distinct = np.bincount(word_owner[order][fresh], minlength=n)
        again = np.bincount(word_owner[1:][words[1:] == words[:-1]], minlength=n)
        out[:, -5] = distinct / count
        out[:, -4] = again / count
        out[:, -3] = np.log1p(count)
        out[:, -2] = np.log1p((sizes - np.bincount(owner[gap], minlength=n)) / count)
    out[:, -1] = np.log1p(sizes)
    return out


class AttentionModel:
    """Encoder, gated attention over the passages of a document, and a score."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)

        def weights(a: int, b: int) -> np.ndarray:
            return (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)

        self.mean = np.zeros(N_FEATURES, np.float32)
        self.scale = np.ones(N_FEATURES, np.float32)
        self.p = {"encode": weights(N_FEATURES, HIDDEN), "shift": np.zeros(HIDDEN, np.float32),
                  "content": weights(HIDDEN, GATES), "gate": weights(HIDDEN, GATES),
                  "attend": weights(GATES, 1), "score": weights(HIDDEN, 1),
                  "bias": np.zeros(1, np.float32)}

    def _forward(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple:
        p = self.p
        h = np.tanh(x @ p["encode"] + p["shift"])
        t, g = np.tanh(h @ p["content"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = ((t * g) @ p["attend"])[:, 0]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return h, t, g, a, z, 1 / (1 + np.exp(-(z @ p["score"] + p["bias"])[:, 0]))

    def predict(self, bags: list[np.ndarray]) -> np.ndarray:
        """Scores of documents; a bag holds the features of one document's passages."""
        sizes = np.array([len(b) for b in bags])
        x = (np.concatenate(bags) - self.mean) / self.scale
        return self._forward(x, np.cumsum(sizes) - sizes, sizes)[-1]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 25,
            batch: int = 64, rate: float = 3e-3, decay: float = 1e-3) -> AttentionModel:
        everything = np.concatenate(bags)
        self.mean, self.scale = everything.mean(axis=0), everything.std(axis=0) + 0.02
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6),
                          0.5 / max(1 - labels.mean(), 1e-6))
        rng = np.random.default_rng(5)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        step = 0
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(bags)), -(-len(bags) // batch)):
                step += 1
                grads = self._gradients([bags[i] for i in chosen], labels[chosen], weight[chosen])
                for k, grad in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (grad - m)
                    v += 0.001 * (grad * grad - v)
                    self.p[k] -= rate * (m / (1 - 0.9**step)
                                         / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                                         + decay * self.p[k])
        return self

    def _gradients(self, bags: list[np.ndarray], labels: np.ndarray,
                   weight: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        sizes = np.array([len(b) for b in bags])
        starts = np.cumsum(sizes) - sizes
        x = (np.concatenate(bags) - self.mean) / self.scale
        h, t, g, a, z, y = self._forward(x, starts, sizes)
        off = ((y - labels) * weight / len(bags)).astype(np.float32)[:, None]
        to_z = np.repeat(off @ p["score"].T, sizes, axis=0)
        to_a = (h * to_z).sum(axis=1)
        to_e = a * (to_a - np.repeat(np.add.reduceat(a * to_a, starts), sizes))
        gated = to_e[:, None] @ p["attend"].T
        to_t, to_g = gated * g * (1 - t * t), gated * t * g * (1 - g)
        to_h = a[:, None] * to_z + to_t @ p["content"].T + to_g @ p["gate"].T
        to_h *= 1 - h * h
        return {"encode": x.T @ to_h, "shift": to_h.sum(axis=0), "content": h.T @ to_t,
                "gate": h.T @ to_g, "attend": (t * g).T @ to_e[:, None], "score": z.T @ off,
                "bias": off.sum(axis=0)}


def _bags(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1)):
                found = passage_features(text.as_py() or "")
                if len(found) > most:
                    starts = np.arange(most) * len(found) // most
                    found = np.add.reduceat(found, starts) / np.diff(np.r_[starts, len(found)])[:, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label.as_py()], pa.int32()),
                     pa.array([found.astype("<f2").tobytes()], pa.binary())],
                    names=["label", "bag"])
    return run


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2500,
                  most_passages: int = 40, id_col: str = "doc_id",
                  text_col: str = "text") -> AttentionModel:
    """Fit the model to labelled documents (``labels``: the id column and ``quality``).

    At most ``per_label`` documents of each label take part, those with the
    smallest hash of their id. All their passages count: a text with more than
    ``most_passages`` trains with the means of that many runs of neighbouring ones. NULL labels and labels without a document are left
    out; of several labels of one document the highest counts.
    """
    known = (labels.where(F.col("quality").isin(0, 1))
             .groupBy(F.col(id_col).alias("labelled")).agg(F.max("quality").alias("label")))
    mixed = F.xxhash64("labelled")
    chosen = [known.where(F.col("label") == k).orderBy(mixed, "labelled").limit(per_label)
              for k in (0, 1)]
    # A broadcast of at most 2 * per_label rows.
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("id") == F.col("labelled"))
              .select(F.col("label").cast("int").alias("label"), "text"))
    rows = sample.mapInArrow(_bags(most_passages), "label int, bag binary").collect()
    model = AttentionModel()
    if not rows:
        return model
    rows.sort(key=lambda r: (r["label"], bytes(r["bag"])))
    bags = [np.frombuffer(r["bag"], "<f2").reshape(-1, N_FEATURES).astype(np.float32) for r in rows]
    return model.fit(bags, np.array([r["label"] for r in rows], np.float32))


def _score(model: AttentionModel):
    """Adds the score to every row; the text is the last column but passes through too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = part.column(part.num_columns - 1)
                scores = model.predict([passage_features(t.as_py() or "") for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(scores.astype(np.float64))],
                    names=[*part.schema.names[:-1], "quality_score"])
    return run


def score_quality(docs: DataFrame, model: AttentionModel, keep: list[str],
                  text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and quality_score (0 to 1, higher is better).

    Only the text is looked at. NULL and empty texts are scored as one empty
    passage; NULL ids and repeated rows pass through. A column of the name
    quality_score is replaced.
    """
    kept = [c for c in keep if c != "quality_score"]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col).alias("scored text"))
    schema = StructType([*docs.select(*[F.col(f"`{c}`") for c in kept]).schema,
                         StructField("quality_score", DoubleType())])
    return rows.mapInArrow(_score(model), schema)
