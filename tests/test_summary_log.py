"""The change log of the insurance summaries against the summaries of each date, loaded anew."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import insurance, summary_log
from quarry.sources.stage import read_line_table
from quarry.sources.tables import TableStore
from quarry.sources.workspace import new_workspace
from tests.test_history import _by_day


def _expected(by_day, days):
    """Changes between consecutive dates, from {(day, summary, group): (min, max)}."""
    found, before = {}, {}
    for day in sorted(days):
        now = {key[1:]: value for key, value in by_day.items() if key[0] == day}
        for group in now.keys() | before.keys():
            if now.get(group) != before.get(group):
                found[day, *group] = before.get(group, (None, None)) + now.get(group, (None, None))
        before = now
    return found


def _found(log):
    rows = log.collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshes_log_every_change(spark, data_root, folder):
    lines = read_line_table(spark, f"{data_root}/{folder}/stage_lines.parquet")
    store = TableStore(spark, new_workspace(spark, "t-changes"))
    cuts = lines.select(F.unix_micros("staged_at").alias("t")).distinct().approxQuantile("t", [0.4, 0.7], 0)
    for cut in cuts:
        summary_log.refresh(store, lines.where(F.unix_micros("staged_at") <= int(cut)))
    log = _found(summary_log.refresh(store, lines))
    by_day = _by_day(f"{data_root}/{folder}")
    assert log == _expected(by_day, {key[0] for key in by_day})
    published = {tuple(r) for r in insurance.published_summaries(store).collect()}
    assert published == {tuple(r) for r in insurance.insurance_run(spark, f"{data_root}/{folder}").collect()}
    assert _found(summary_log.refresh(store, lines)) == log


def test_replaced_uploads(spark):
    # A made-up stage: each entry is an upload of one file with the charges of smokers in one region.
    uploads = [
        ("a", "01T08", "north", [900, 500]),
        ("b", "01T09", "north", [600]),
        ("a", "02T08", "north", [100]),  # the maximum falls to that of b
        ("c", "02T09", "south", [50]),
        ("c", "02T10", "south", []),  # replaced on its own day: south never shows
        ("b", "03T08", "west", [600]),  # north keeps a's range, west is new
        ("a", "03T09", "north", []),  # north is gone
        ("d", "03T10", "north", [100]),  # and back on the same day: minimum as before
    ]
    rows = []
    for path, at, region, charges in uploads:
        text = ["smoker,region,charges"] + [f"yes,{region},{c}" for c in charges]
        rows += [(f"insurance/{path}.csv.gz", f"2024-01-{at}:00:00", i, line) for i, line in enumerate(text, 1)]
    lines = spark.createDataFrame(rows, "path string, at string, line_no long, line string").withColumn("staged_at", F.to_timestamp("at")).drop("at")
    want = {
        (1, "north"): (None, None, 500, 900),
        (2, "north"): (500, 900, 100, 600),
        (3, "north"): (100, 600, 100, 100),
        (3, "west"): (None, None, 600, 600),
    }
    for cuts in ([], ["01T08", "02T08", "02T09", "03T08", "03T09"]):
        store = TableStore(spark, new_workspace(spark, "t-changes"))
        for cut in cuts:
            summary_log.refresh(store, lines.where(F.col("staged_at") <= F.lit(f"2024-01-{cut}:00:00").cast("timestamp")))
        log = _found(summary_log.refresh(store, lines).where("summary = 'smoker'"))
        assert {(day.day, group): tuple(v and int(v) for v in values) for (day, _, group), values in log.items()} == want
