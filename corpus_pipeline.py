"""Prepares a document collection for training, one stage after the other.

Every stage takes the documents that the stage before it kept. Its result is
written to the shared folder and read again, so a lost executor never brings
back earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import jobs
from starmart.sources.star_store import work_root
from starmart.sources.tables import source_path

STAGES = [
    ("quality", jobs.of_good_quality),
    ("common lines", jobs.without_common_lines),
    ("near duplicates", jobs.one_of_each_group),
    ("benchmark passages", jobs.without_benchmark_passages),
    ("encoding", jobs.encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    folder = f"{work_root(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
