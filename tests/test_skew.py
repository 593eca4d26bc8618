"""One file holding most of the lines: records stay exact and its lines are parsed by many tasks,
whether the per-file tables are broadcast or joined by a shuffle."""

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import ingest, joins
from tests.bruteforce import parse_upload

STAGED = datetime.datetime(2024, 1, 1)


def _lines():
    """A hot file of 6,000 records, two small files (one header-only) and a blank-led file."""
    rows = [("insurance/hot.csv.gz", STAGED, 1, "age,sex,charges")]
    rows += [("insurance/hot.csv.gz", STAGED, n, f'{n % 90},"m,{n}",{n}.5') for n in range(2, 6002)]
    rows += [("insurance/hot.csv.gz", STAGED, 6002, "  ")]
    rows += [("insurance/small.csv.gz", STAGED, 1, "AGE,Sex\r"), ("insurance/small.csv.gz", STAGED, 2, '7,""\r')]
    rows += [("insurance/empty.csv.gz", STAGED, 1, "age,charges")]
    rows += [("steam/led.csv.gz", STAGED, 1, ""), ("steam/led.csv.gz", STAGED, 2, "id,name"), ("steam/led.csv.gz", STAGED, 3, "1,a,extra")]
    return rows


def _expected(rows):
    uploads = {}
    for path, at, n, line in rows:
        uploads.setdefault((path, at), []).append((n, line))
    want = Counter()
    for (path, _), lines in uploads.items():
        parsed = parse_upload(sorted(lines))
        for n, _, rec in parsed[2]:
            want[(path, n, tuple(sorted(rec.items())))] += 1
    return want


@pytest.mark.parametrize("max_bytes", [joins.BROADCAST_MAX_BYTES, 0])
def test_hot_file_is_parsed_exactly_by_many_tasks(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", max_bytes)
    rows = _lines()
    lines = spark.createDataFrame(rows, "path string, staged_at timestamp, line_no long, line string").repartition(8)
    records = ingest.parse_records(lines, ["insurance", "steam"])
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == (max_bytes > 0)
    tagged = records.withColumn("task", F.spark_partition_id()).collect()
    got = Counter((r.path, r.line_no, tuple(sorted(r.record.items()))) for r in tagged)
    assert got == _expected(rows)
    hot_tasks = {r.task for r in tagged if r.path == "insurance/hot.csv.gz"}
    assert len(hot_tasks) > 1
