"""Merging streams into stored state."""

from __future__ import annotations

import pytest
from starmart.streaming.jobs import merge_latest

SCHEMA = "id long, at long, note string"


def test_times_of_a_key_are_not_broadcast(spark, capsys):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], SCHEMA)
    merged = merge_latest(None, rows, "id", "at", ["id", "at", "note"])
    merged.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert [tuple(r) for r in merged.collect()] == [(1, 2, "b", [1, 2])]
