"""The corpus pipeline and its stages on a small folder of made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import jobs, language_id, quality
from starmart.llm.tokenizer_file import tokenizer_path

SHARED = "This notice is printed below every page of the collection."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts, junk, a near copy, a benchmark passage and a line that many share."""
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    texts = {i: " ".join(rng.choice(words) for _ in range(80)).capitalize() + "." for i in range(1, 121)}
    texts |= {i: f"win {rng.choice(words)} !! | " * 40 for i in range(200, 320)}  # junk
    texts |= {i: f"{texts[i]}\n{SHARED}" for i in range(1, 9)}
    texts[130] = texts[40] + " more"
    passage = " ".join(words[:14])
    texts[131] = f"{texts[50][:300]} {passage} {texts[51][:300]}"
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, 5, "x", 1.5) for i, text in texts.items()] + [(None, texts[60] + " Without id, other end.", 5, "x", 1.5)]
    spark.createDataFrame(rows, "doc_id long, text string, label int, row_key string, leaked_id double").write.parquet(
        str(path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 200), 0) for i in texts if i % 3], "doc_id long, quality int, toxic int").write.parquet(
        str(path / "labels.parquet"))
    spark.createDataFrame([("q1", passage), ("q2", "Paris"), ("q3", None)], "item_id string, text string").write.parquet(
        str(path / "benchmark.parquet"))
    return str(path), texts


def test_pipeline_keeps_clean_documents(spark, folder):
    path, texts = folder
    got = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in corpus_pipeline.run(spark, path).collect()}
    assert set(got) == set(range(1, 121))  # of near copies the smallest id stays, of a copy without id the other
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for i in (1, 7, 8, 40):
        left = texts[i].split("\n")[0] if i < 8 else texts[i]
        assert got[i] == library.encode(left, add_special_tokens=False).ids


def test_stages_keep_all_columns(spark, folder):
    path, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.columns == docs.columns
        row = kept.where("doc_id = 20").first()
        assert (row.label, row.row_key, row.leaked_id) == (5, "x", 1.5)
        assert stage(spark, docs.limit(0), path).count() == 0


def test_repeated_words_count_after_leading_space():
    plain, moved = (quality.passage_features(t)[0, -5:-2] for t in ("good good word", "\n good good word"))
    assert np.allclose(plain, moved)


def test_letters_far_apart_have_their_own_vectors():
    one, other = language_id.text_vectors([chr(0x4E00) * 3, chr(0x4E00 + 1023) * 3])
    assert abs(one @ other) < 0.2 * (one @ one)


def test_surrogates_need_a_key_to_be_repeated(spark, tmp_path, monkeypatch):
    # A made-up phone number.
    spark.createDataFrame([(1, "Call 212-555-0187 now")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    without = {jobs.documents_with_surrogates(spark, str(tmp_path)).first().text for _ in range(2)}
    monkeypatch.setenv("SURROGATE_KEY", "for this test")
    with_key = {jobs.documents_with_surrogates(spark, str(tmp_path)).first().text for _ in range(2)}
    assert len(without) == 2 and len(with_key) == 1
