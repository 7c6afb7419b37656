"""Exact duplicates, hard negatives and spelling variants against plain versions."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import pyarrow as pa
import pytest

from starmart.llm import exact_dedup, hard_negatives, spelling_variants


def test_exact_duplicates_equal_plain_grouping(spark):
    rng = random.Random(2)
    texts = [None, "", "Ä b", "ä b", "A b", "a B", " a b", "x" * 5000] + [f"t{rng.randrange(60)}" for _ in range(200)]
    texts += ["very common"] * 150
    rows = [(i, t, 1, "g") for i, t in enumerate(texts)] + [(None, "very common", 2, None), (None, "own", 3, None)]
    rows += rows[4:6]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, digest string").repartition(7)
    groups = collections.defaultdict(list)
    lowered = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256((text or "").encode().translate(lowered)).digest()].append(doc_id)
    got = exact_dedup.exact_duplicates(docs, counters=4).collect()
    assert len(got) == len(rows)
    for r in got:
        group = groups[bytes(r.digest)]
        assert r.group_size == len(group)
        assert r.keep_id == max((i for i in group if i is not None), default=None)
    assert collections.Counter(bytes(r.digest) for r in got if r.kept) == collections.Counter(groups.keys())
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_frequent_items_are_never_missed():
    rng = random.Random(5)
    items = [b"%d" % int(rng.paretovariate(0.6)) for _ in range(5000)]
    counters = exact_dedup.FrequentItems(20)
    for at in range(0, len(items), 300):
        counters.add(pa.array(items[at:at + 300], pa.binary()))
    assert len(counters.counts) <= 20
    for item, n in collections.Counter(items).items():
        assert n - len(items) / 21 <= counters.counts.get(item, 0) <= n


def plain_negatives(rows, is_anchor, n_positives, n_negatives):
    """The same answer from all scores."""
    ints = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = set()
    for anchor in filter(is_anchor, ints):
        label, query = ints[anchor]
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, (other, v) in ints.items()
                        if i != anchor and len(v) == len(query))
        for ps, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            fitting = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps]
            out |= {(anchor, positive, rank, i, -ps, -s) for rank, (s, i, _) in enumerate(fitting[:n_negatives], 1)}
    return out


@pytest.mark.parametrize("shard_rows", [16_384, 150])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    rng = random.Random(7)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in centres[i % 5]], rng.choice((i % 5, i % 3))) for i in range(600)]
    rows += [(1000 + i, rows[3][1], i % 2) for i in range(200)]  # one very common vector
    rows += [(2000 + i, [rng.random() for _ in range(3)], i % 2) for i in range(20)]  # shorter ones
    odd = [(None, [1.0] * 6, 1), (5000, None, 1), (5050, [1.0] * 6, None), (5100, [], 1), (5150, [None] * 6, 1),
           (5200, [float("nan")] + [1.0] * 5, 1), (5250, [float("inf")] * 6, 1), (5300, [1e30] * 6, 1)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd + rows[:50]],
                                  "vec_id long, embedding array<double>, label int, rank int, score int")
    got = hard_negatives.mine_hard_negatives(table, table.vec_id % 50 == 0, 4, 3)
    want = plain_negatives(rows, lambda i: i % 50 == 0, 4, 3)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) > 100 and set(found) == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.vec_id % 50 == 0).count() == 0


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_all_comparisons(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 7))) for _ in range(60)]
    texts = [" ".join(rng.choice(stems[:int(rng.paretovariate(0.5)) % 60 + 1]).upper() for _ in range(300))
             for _ in range(20)] + [None, "", "aaaaa1aaaaa-aaaaa aaaaaa " * 9]
    # A chain of forms, each at least twice as frequent as the one before it.
    texts.append("chains " * 3 + "chaines " * 6 + "chaine " * 13 + "chaime " * 26 + "chaimex " * 60)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    lowered = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lowered)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-counts[o], o) for o in counts if one_edit_apart(w, o)) for w in counts}
    form = {w: found[0][1] for w, found in near.items() if found and -found[0][0] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = spelling_variants.spelling_variants(spelling_variants.word_counts(docs)).collect()
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w)))
                                       for w, n in counts.items()}
    assert len(got) == len(counts) and any(r.form and r.root != r.form for r in got)
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(docs.limit(0))).count() == 0
