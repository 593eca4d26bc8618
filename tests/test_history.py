"""Catalog versions, tag trends, backfill, quarantine and expected charges against plain statements of their rules."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import backfill, catalog_history, charge_model, games, insurance, quarantine
from quarry.sources.tables import TableStore
from quarry.sources.workspace import new_workspace
from tests.bruteforce import parse_upload, read_uploads
from tests.test_equivalent_sql import duckdb_result

FOLDERS = ["sf0.001", "odd"]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_game_history(spark, data_root, folder):
    columns, want = duckdb_result(f"{data_root}/{folder}", catalog_history.GAME_HISTORY_SQL)
    found = catalog_history.game_history(spark, f"{data_root}/{folder}")
    assert found.columns == columns
    rows = [tuple(v.normalize() if isinstance(v, Decimal) else v for v in r) for r in found.collect()]
    assert len(rows) == want.total() and set(rows) == set(want)
    last = [r[0] for r in rows if r[-1] is None]
    assert len(last) == len(set(last)) == len({r[0] for r in rows})


def test_a_returning_value_is_a_new_version(spark):
    # Made-up loads of one game: repeated, changed in one column, changed back, two rows in one load.
    rows = [(1, "f1", 1, "a"), (1, "f1", 1, "a"), (2, "f2", 1, "a"), (3, "f3", 1, None), (4, "f4", 1, None), (5, "f5", 9, "x"), (5, "f5", 10, "a"), (6, "f6", 1, "a")]
    frame = spark.createDataFrame([(7, *r) for r in rows] + [(None, 1, "f1", 1, "a")], "id long, at int, file string, line long, name string")
    found = catalog_history.history.versions(frame, "id", "at", ["file", "line"]).collect()
    assert {tuple(r) for r in found} == {(7, "a", 1, 3), (7, None, 3, 5), (7, "a", 5, None)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_tag_trends(spark, data_root, folder):
    columns, want = duckdb_result(f"{data_root}/{folder}", catalog_history.TAG_TRENDS_SQL)
    found = catalog_history.tag_trends(spark, f"{data_root}/{folder}")
    assert found.columns == columns
    want = {(r[0], r[1]): r[2:] for r in want}
    rows = found.collect()
    assert len(rows) == len(want)
    for r in rows:
        n, share, mean = want[r.tag, r.year]
        assert r.n_games == n and math.isclose(r.year_share, share) and 0 < r.year_share <= 1
        assert r.mean_positivity is mean is None or math.isclose(r.mean_positivity, mean)


def _by_day(folder):
    """The summaries of each landing date by loading the stage anew for it."""
    uploads = read_uploads(f"{folder}/stage_lines.parquet", latest_only=False)
    uploads = {k: v for k, v in uploads.items() if k[0].startswith("insurance/")}
    found = {}
    for day in {at.astimezone(dt.timezone.utc).date() for _, at in uploads}:
        latest = {}
        for path, at in sorted(uploads, key=lambda k: k[1]):
            if at.astimezone(dt.timezone.utc).date() <= day:
                latest[path] = at
        groups = defaultdict(list)
        for upload in latest.items():
            for *_, record in (parse_upload(uploads[upload]) or (0, 0, []))[2]:
                if "CHARGES" not in record:
                    continue
                charges = round_half_up(record["CHARGES"])
                age = str(int(round_half_up(record["AGE"], "1"))) if "AGE" in record else None
                groups["age", age].append(charges)
                if record.get("SMOKER") == "yes":
                    groups["smoker", record.get("REGION")].append(charges)
                if "BMI" in record and round_half_up(record["BMI"]) > 30:
                    groups["obesity", record.get("REGION")].append(charges)
        found |= {(day, *group): (min(values), max(values)) for group, values in groups.items()}
    return found


def round_half_up(text, step="0.01"):
    return Decimal(text).quantize(Decimal(step), "ROUND_HALF_UP")


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill(spark, data_root, folder):
    rows = backfill.insurance_backfill(spark, f"{data_root}/{folder}").collect()
    found = {(r.run_date, r.summary, r.group_key): (r.min_charges, r.max_charges) for r in rows}
    assert len(found) == len(rows) and found == _by_day(f"{data_root}/{folder}")


def test_replaced_upload_counts_until_its_day(spark):
    # A made-up stage: a high charge that is replaced on the third day, and one replaced on its own day.
    head, row = "age,sex,bmi,children,smoker,region,charges", "40,f,20,0,yes,north,{}"
    uploads = [("a", "01 10", "900"), ("a", "03 09", "100"), ("b", "02 10", "bad"), ("b", "02 11", "200"), ("c", "04 10", None)]
    rows = []
    for path, at, charges in uploads:
        text = [head] + ([row.format(charges)] if charges else [])
        rows += [(f"insurance/{path}.csv.gz", f"2024-01-{at}:00:00", i, line) for i, line in enumerate(text, 1)]
    lines = spark.createDataFrame(rows, "path string, at string, line_no long, line string").withColumn("staged_at", F.to_timestamp("at"))
    found = backfill.backfill(TableStore(spark, new_workspace(spark, "t-backfill")), lines.drop("at")).where("summary = 'smoker'")
    assert [(r.run_date.day, int(r.min_charges), int(r.max_charges)) for r in found.orderBy("run_date").collect()] == [
        (1, 900, 900), (2, 200, 900), (3, 100, 200), (4, 100, 200)
    ]


def test_quarantine_of_clean_input_equals_both_runs(spark, data_root):
    folder, root = f"{data_root}/sf0.001", new_workspace(spark, "t-quarantine")
    rows = quarantine.quarantine_run(spark, folder, root)
    records = [parse_upload(v) for v in read_uploads(f"{folder}/stage_lines.parquet").values()]
    assert rows.count() == rows.select("path", "line_no").distinct().count() == sum(len(r[2]) for r in records if r)
    assert rows.where("status = 'quarantined'").count() == 0
    store = TableStore(spark, root)
    assert _bag(insurance.published_summaries(store)) == _bag(insurance.insurance_run(spark, folder))
    assert _bag(store.read(games.RATINGS_TABLE)) == _bag(games.games_run(spark, folder))


def test_quarantine_of_bad_numbers(spark):
    # Made-up records with numbers that no typed column can hold.
    files = {
        "insurance/a": ["age,bmi,children,charges,region,smoker", "x,20,0,,n,yes", "1,1000,z,5,n,yes", "1,20,0,,n,yes", "41,20,0,7.5,n,yes"],
        "steam/b": ["id,year,name", "1,2020.0,x", "99999999999999999999,2021,y"],
    }
    rows = [(f"{path}.csv.gz", i, line) for path, text in files.items() for i, line in enumerate(text, 1)]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string").withColumn("staged_at", F.lit("2024-01-01").cast("timestamp"))
    store = TableStore(spark, new_workspace(spark, "t-quarantine"))
    found = {(r.path[0], r.line_no): (r.status, r.bad_columns) for r in quarantine.run(store, lines).collect()}
    assert found == {
        ("i", 2): ("quarantined", ["age"]),
        ("i", 3): ("quarantined", ["bmi", "children"]),
        ("i", 4): ("dropped", []),
        ("i", 5): ("typed", []),
        ("s", 2): ("typed", []),
        ("s", 3): ("quarantined", ["id"]),
    }
    assert {r.record["REGION"] for r in store.read(quarantine.QUARANTINE).where("dataset = 'insurance'").collect()} == {"n"}
    assert [r.age for r in store.read("insurance_clean").collect()] == [41] and store.read("games_typed").count() == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_expected_charges(spark, data_root, folder):
    rows = charge_model.expected_charges(spark, f"{data_root}/{folder}").collect()
    texts = [sorted({r[name] for r in rows}) for name in charge_model.CATEGORIES]
    matrix = [
        [1, r.age, float(r.bmi), r.children] + [r[name] == text for name, known in zip(charge_model.CATEGORIES, texts) for text in known]
        for r in rows
    ]
    matrix, charges = np.array(matrix, float), np.array([float(r.charges) for r in rows])
    want = matrix @ np.linalg.lstsq(matrix, charges, rcond=None)[0]
    assert len(rows) > 100 and np.allclose([r.expected_charges for r in rows], want, rtol=1e-7, atol=1e-6)


def test_expected_charges_of_dependent_columns(spark, tmp_path):
    # Made-up policies: the numbers depend on each other, one never varies, and smoker follows sex.
    text = [
        ("f", i, str(i), "mw"[i % 2], str(2 * i), "3", ["yes", "no"][i % 2], "n", str(100 + 7 * i + 50 * (i % 2))) for i in range(40)
    ]
    names = "load_file string, load_line long, age string, sex string, bmi string, children string, smoker string, region string, charges string"
    frame = spark.createDataFrame(text, names).withColumn("loaded_at", F.lit("2024-01-01").cast("timestamp"))
    frame.write.parquet(f"{tmp_path}/policy_records.parquet")
    found = charge_model.expected_charges(spark, str(tmp_path)).collect()
    assert len(found) == 40 and all(math.isclose(r.expected_charges, r.charges, rel_tol=1e-9) for r in found)
    frame.limit(0).write.parquet(f"{tmp_path}/none/policy_records.parquet")
    assert charge_model.expected_charges(spark, f"{tmp_path}/none").count() == 0
