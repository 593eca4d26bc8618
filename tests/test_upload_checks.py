"""Sources of the summaries' bounds and drift of files, against plain statements of their rules."""

import math
from bisect import bisect_right
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.functions.casts import TEXT
from quarry.operators import distributions, typed
from quarry.plans import insurance, summary_sources, upload_drift
from tests.bruteforce import parse_upload, read_uploads
from tests.test_history import round_half_up

FOLDERS = ["sf0.001", "odd"]


def _records(folder):
    for (path, at), lines in read_uploads(f"{folder}/stage_lines.parquet").items():
        for line_no, _, record in (parse_upload(lines) or (0, 0, []))[2]:
            yield path, at, line_no, record


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_sources(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    ranges = {(r.summary, r.group_key): (r.min_charges, r.max_charges) for r in insurance.insurance_run(spark, folder).collect()}
    texts = {(r["path"], r["staged_at"], r["line_no"]): r["line"] for r in pq.read_table(f"{folder}/stage_lines.parquet").to_pylist()}
    want = set()
    for path, at, line_no, record in _records(folder):
        if not path.startswith("insurance/") or "CHARGES" not in record:
            continue
        charges = round_half_up(record["CHARGES"])
        groups = [("age", str(int(round_half_up(record["AGE"], "1"))) if "AGE" in record else None)]
        groups += [("smoker", record.get("REGION"))] * (record.get("SMOKER") == "yes")
        groups += [("obesity", record.get("REGION"))] * ("BMI" in record and round_half_up(record["BMI"]) > 30)
        for group in groups:
            for bound, value in zip(("min", "max"), ranges[group], strict=True):
                if charges == value:
                    want.add((*group, bound, charges, path, line_no, texts[path, at, line_no]))
    rows = summary_sources.summary_sources(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert {(r.summary, r.group_key, r.bound) for r in rows} == {(*group, bound) for group in ranges for bound in ("min", "max")}


def _drift(values):
    """{(group, measure): (n, drift)} by comparing shares at every value that occurs."""
    found = {}
    for measure in {m for _, m in values}:
        groups = {g: sorted(v) for (g, m), v in values.items() if m == measure}
        for group, own in groups.items():
            others = sorted(x for g, v in groups.items() if g != group for x in v)
            if others:
                share = [abs(bisect_right(own, x) / len(own) - bisect_right(others, x) / len(others)) for x in {*own, *others}]
                found[group, measure] = len(own), max(share)
    return found


def _assert_drift(rows, want, names):
    found = {tuple(r[n] for n in names): (r.n_values, r.drift) for r in rows}
    assert len(found) == len(rows) and found.keys() == want.keys()
    assert all(found[k][0] == n and math.isclose(found[k][1], drift, abs_tol=1e-12) for k, (n, drift) in want.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_upload_drift(spark, data_root, folder):
    values = defaultdict(list)
    kinds = {name: kind for name, kind in typed.POLICY_COLUMNS + typed.GAME_COLUMNS if kind is not TEXT and name != "id"}
    policy = {name for name, _ in typed.POLICY_COLUMNS}
    for path, _, _, record in _records(f"{data_root}/{folder}"):
        for name, kind in kinds.items():
            if name.upper() in record and (name in policy) == path.startswith("insurance/"):
                values[path, name].append(round_half_up(record[name.upper()], Decimal(1).scaleb(-getattr(kind, "scale", 0))))
    rows = upload_drift.upload_drift(spark, f"{data_root}/{folder}").collect()
    _assert_drift(rows, _drift(values), ("path", "column_name"))


def test_drift_of_made_up_groups(spark):
    # One group in another unit, one hot group with very many values, nulls, and a measure that only one group has.
    rows = [("cents", "m", 100 * i + 5000) for i in range(20)] + [("hot", "m", i * 7 % 3000) for i in range(3000)]
    rows += [("few", "m", 1), ("few", "m", 1), ("few", "m", None), ("none", "m", None), ("hot", "alone", 1)]
    found = distributions.drift_from_others(spark.createDataFrame(rows, "g string, m string, v long"), "g", "m", "v")
    values = defaultdict(list)
    for group, measure, value in rows:
        if value is not None:
            values[group, measure].append(value)
    collected = found.collect()
    _assert_drift(collected, _drift(values), ("g", "m"))
    assert {r.g: r.drift for r in collected}["cents"] == 1
    assert distributions.drift_from_others(found.select("g", "m", F.lit(None).cast("long").alias("v")), "g", "m", "v").count() == 0
