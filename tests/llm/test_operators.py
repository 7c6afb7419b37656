"""Operators for text collections against plain versions, on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import (
    bpe_codec,
    components,
    jaccard_join,
    jobs,
    language_id,
    line_dedup,
    neighbours,
    phrase_index,
    quality,
    surrogates,
    token_counts,
)
from starmart.llm.tokenizer_file import tokenizer_path

SCHEMA = "doc_id long, text string, n_lines int, score double"
ODD_TEXTS = [None, "", "   ", "\n\n", "a", "a" * 3000, "Ünï çödé ΑΣ 漢字  x", "<|endoftext|> and it's",
             "x\r\n y\t\x1cz", "same text here", "same text here"]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]


def docs(spark, texts, first=1):
    """Documents with two columns whose names clash with results."""
    return spark.createDataFrame([(i, t, 7, 0.5) for i, t in enumerate(texts, first)], SCHEMA)


def test_token_counts_equal_the_library(spark, words):
    texts = ODD_TEXTS + [" ".join(words), "".join(words)]
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in token_counts.token_counts(docs(spark, texts), path).collect()}
    for i, text in enumerate(texts, 1):
        text = text or ""
        assert got[i].n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:40]
        assert got[i].n_bytes == len(text.encode())


def test_codec_equals_the_library(spark, words):
    texts = ODD_TEXTS + [" ".join(words), "".join(words)]
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe_codec.encode_decode(docs(spark, texts), path).collect()}
    for i, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_common_lines_stay_in_the_last_holder(spark):
    line = "This line is long enough to be compared, surely."
    texts = [f"own {i}\n  {line.upper() if i % 2 else line} \nshort" for i in range(5)] + ODD_TEXTS
    rows = docs(spark, texts)
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(rows.unionByName(rows)).collect()}
    for i in range(1, 5):
        assert got[i].text == f"own {i - 1}\nshort" and (got[i].n_lines, got[i].n_dropped) == (3, 1)
    assert got[5].text == texts[4] and got[5].n_dropped == 0
    assert got[6].text == "" and got[6].n_lines == 1
    assert line_dedup.drop_common_lines(rows.limit(0)).count() == 0


def brute_passages(text, items, width):
    found = phrase_index.split_words(text)
    hit, names = set(), set()
    for name, item in items:
        item = phrase_index.split_words(item)
        size = min(width, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            for at in range(len(found) - size + 1):
                if found[at:at + size] == item[k:k + size]:
                    hit |= set(range(at, at + size))
                    names.add(str(name))
    return len(found), len(hit), sorted(names)


def test_passages_equal_brute_force(spark, words):
    rng = random.Random(5)
    few = words[:6]
    texts = [" ".join(rng.choice(few) for _ in range(rng.randint(0, 60))) for _ in range(40)] + ODD_TEXTS
    items = [(i, " ".join(rng.choice(few) for _ in range(n))) for i, n in enumerate([2, 3, 5, 9, 0, 4])]
    items += [(9, None), (10, texts[0])]
    got = phrase_index.find_passages(docs(spark, texts), spark.createDataFrame(
        items, "item_id long, text string"), width=4).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == brute_passages(texts[r.doc_id - 1], items, 4)


def test_passages_with_other_words_among_them(spark):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    rows = docs(spark, ["a red x green blue b", "red x y green blue", "green red blue", "blue", "red green", "blue"])
    got = {r.doc_id: r.n_hit for r in phrase_index.find_passages(rows, items, slop=1).collect()}
    assert got == {1: 4, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, words, width, percent):
    rng = random.Random(6)
    base = [rng.choice(words) for _ in range(160)]
    texts = ["", None, "a", "a"]
    for _ in range(120):  # copies with up to 9 changed words, on both sides of the threshold
        text = list(base)
        for _ in range(rng.randint(0, 9)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join(text))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    sets = [set(jaccard_join.shingle_hashes(t, width).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    got = {r.doc_id: r for r in jaccard_join.near_duplicate_groups(docs(spark, texts), width, percent).collect()}
    assert {i: got[i + 1].component_id - 1 for i in range(len(texts))} == dict(enumerate(root))
    assert [got[i + 1].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(90, 80), (80, 85)], "x long, y long")
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 80: 80, 85: 80, 90: 80}


def test_neighbours_find_most_of_the_nearest(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((1500, 16)).astype(np.float32)
    vectors[700:760] = vectors[3]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 1500, 20):
        score = np.round(exact @ exact[q], 9)
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:10]
        hits += len(set(best) & set(got[q]))
        assert len(got[q]) == 10 and q not in got[q]
    assert hits >= 0.9 * 10 * 75


def test_surrogates_keep_kind_and_identity(spark):
    """All names, numbers and keys are made up for the test."""
    texts = ["Mail Ann.42@mail.example.com or ann.42@mail.example.com, +1 (988) 555-2485 or 988-555-2485.",
             "Mrs Anna Smith met Mr Smith; card 4111 1111 1111 1111, host 42.144.35.254.", None, "",
             "Version 2.0 of 2024-01-02 has nothing personal."]
    got = [r.text for r in surrogates.replace_personal_data(docs(spark, texts), "key").orderBy("doc_id").collect()]
    assert got[2:] == texts[2:]
    mails = [w.strip(",") for w in got[0].split() if "@" in w]
    assert mails[0] == mails[1] and mails[0] not in texts[0]
    assert got[0].split("(")[1][:3] == got[0].rsplit(" ", 1)[1][:3]
    woman, man = got[1].split(" met ")[0].split(), got[1].split(" met ")[1].split(";")[0].split()
    assert woman[0] == "Mrs" and woman[1].endswith("a") and woman[2] == man[1] != "Smith"
    card = [int(d) for d in got[1].split("card ")[1][:19].replace(" ", "")]
    assert sum(card[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in card[-2::-2]) in range(0, 200, 10)


def test_surrogates_never_run_out(spark):
    """All passwords and addresses are made up for the test."""
    texts = ["password=******** stays", *[f"password=*****{i}" for i in range(10)],
             *[f"_@_.{end}" for end in ("com", "org", "net")]]
    rows = surrogates.replace_personal_data(docs(spark, texts), "key").orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[0].n_replaced == 0
    new = [r.text for r in rows[1:]]
    assert len(set(new)) == len(new) and not set(new) & set(texts)
    kinds = spark.range(20).selectExpr("'latin-s' kind", "cast(id as string) norm", "cast(id as int) tries")
    names = [r[0] for r in kinds.select(surrogates._surrogate("key")).collect()]
    assert max(map(len, names)) == 3 * 22


def test_surrogates_of_long_names_and_other_spellings(spark):
    """All names, numbers and credentials are made up for the test."""
    texts = ["Mr John Michael Smith and Dr J. Smith's wife. Later John met Smith-Jones, Smith and Frau von Ahlen.",
             'password: hunter2, "passwd": "two words" TOKEN="' + "aB3" * 40 + '" pwd=' + "x7" * 50 + " api_key: " + "k9" * 12,
             "Card 3782 822463 10005 or 378282246310005.", "John Smith has no title here. password: ****",
             "Господин Иван Петров ждёт. Петров ушёл."]
    rows = surrogates.replace_personal_data(docs(spark, texts), "key").orderBy("doc_id").collect()
    got = [r.text for r in rows]
    for old in ("John", "Michael", "Smith", "J.", "Ahlen"):
        assert old not in got[0]
    words = got[0].replace("'s", "").replace("-", " ").replace(",", "").split()
    assert words[3] == words[7] == words[12] == words[14] and words[1] == words[10], got[0]
    assert "Frau von " in got[0] and " wife. Later " in got[0]
    for old in ("hunter", "two", "words", "aB3", "x7x7", "k9k9"):
        assert old not in got[1]
    assert len(got[1]) == len(texts[1]) and got[1].startswith("password: ") and rows[1].n_replaced == 5
    first, second = got[2][5:22].replace(" ", ""), got[2][26:41]
    assert first == second != "378282246310005"
    assert got[3] == texts[3]
    russian = got[4].replace(".", "").split()
    assert russian[0] == "Господин" and russian[2] == russian[4] != "Петров" and russian[1] != "Иван"


def test_languages_of_held_out_texts(spark, words):
    rng = random.Random(9)
    styles = {"xx": "aeiou", "yy": "krstp", "zz": "äöü"}
    made = [(i, lang, " ".join("".join(rng.choice(styles[lang]) for _ in range(5)) for _ in range(30)))
            for i, lang in enumerate(rng.choices(list(styles), k=60))]
    table = spark.createDataFrame(made, "doc_id long, lang string, text string")
    names, profiles = language_id.learn_profiles(table.where("doc_id < 40"))
    got = {r.doc_id: r for r in language_id.identify_language(table, names, profiles).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, lang, _ in made if i >= 40)
    odd = language_id.identify_language(docs(spark, [None, "", "123 !"]), names, profiles).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3


def test_quality_of_held_out_texts(spark, words):
    rng = random.Random(10)
    made = []
    for i in range(240):
        text = " ".join(rng.choice(words) for _ in range(rng.randint(50, 400)))
        made.append((i, text + " " + "$$$ ### " * 60 if i % 3 == 0 else text, i % 3 > 0))
    table = spark.createDataFrame([m[:2] for m in made], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in made if i < 180] + [(999, 1), (3, None)],
                                   "doc_id long, quality int")
    model = quality.train_quality(table, labels)
    got = {r.doc_id: r.quality_score for r in quality.score_quality(table, model, ["doc_id"]).collect()}
    assert all((got[i] >= 0.3) == good for i, _, good in made if i >= 180)
    assert quality.score_quality(docs(spark, ODD_TEXTS), model, ["doc_id"]).count() == len(ODD_TEXTS)


def test_short_benchmark_items_remove_only_whole_texts(spark, tmp_path):
    long = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("a", "Paris"), ("b", long)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    table = docs(spark, ["We saw Paris in spring", "paris!", "so " + long + " it is", "Paris Paris", None])
    kept = jobs.without_benchmark_passages(spark, table, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 4, 5]


def test_documents_without_unique_ids_are_judged_by_their_text(spark, words, tmp_path):
    texts = [" ".join(words[i:i + 40]) for i in (0, 50, 100, 150)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[1]), (8, texts[2]), (8, texts[3]),
            (9, texts[3]), (8, texts[2])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in jobs.one_of_each_group(spark, table, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[3], rows[4], rows[5]], key=str)
    spark.createDataFrame([("a", texts[0])], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = [tuple(r) for r in jobs.without_benchmark_passages(spark, table, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted(rows[2:], key=str)
