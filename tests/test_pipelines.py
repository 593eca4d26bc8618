"""Small end-to-end runs of both pipelines from hand-written staged files, and their state rules."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.operators import summaries, typed
from quarry.plans import games, insurance
from quarry.sources.tables import TableStore
from quarry.sources.workspace import new_workspace

INSURANCE_CSV = """age,sex,bmi,children,smoker,region,charges
20,female,30.004,0,yes,north,100.004
20,female,30.00,0,yes,north,100.001
20,male,30.005,1,yes,north,250.505
35,male,41,2,Yes,south,900
35,female,,0,no,south,50
50,male,33,0,yes,,700
64,male,45,3,yes,west,
"""

GAMES_CSV = """Year,id,name,metacritic_rating,reviewer_rating,unused
2010,1,"Rock, Paper",90.0,3,x
2010,2,Maze,70,9,x
2010,2,Maze,70,9,x
2011,3,Orbit,,5,
,4,Untitled,60,,
"""

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def stage(spark, files: dict[str, str], at=T0):
    """A line table from {path: file text}; CRLF and blank lines are kept as lines."""
    rows = []
    for path, text in files.items():
        for i, line in enumerate(text.split("\n")[:-1] if text.endswith("\n") else text.split("\n"), start=1):
            rows.append((path, at, i, line))
    return spark.createDataFrame(rows, "path string, staged_at timestamp, line_no bigint, line string")


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_insurance_pipeline_small(spark):
    root = new_workspace(spark, "t-ins")
    lines = stage(spark, {"insurance/2024/03/01/a.csv.gz": INSURANCE_CSV, "insurance/2024/03/01/a.csv": INSURANCE_CSV})
    insurance.run_pipeline(spark, lines, root)
    store = TableStore(spark, root)
    assert store.read("insurance_clean").count() == 5
    assert _rows(store.read("smoker_charges_by_region"), "region", "min_charges", "max_charges") == sorted(
        [("north", D("100.00"), D("250.51")), (None, D("700.00"), D("700.00"))], key=repr
    )
    assert _rows(store.read("obesity_charges_by_region"), "region", "min_charges", "max_charges") == sorted(
        [("north", D("250.51"), D("250.51")), ("south", D("900.00"), D("900.00")), (None, D("700.00"), D("700.00"))], key=repr
    )
    assert _rows(store.read("charges_by_age"), "age", "min_charges", "max_charges") == sorted(
        [(20, D("100.00"), D("250.51")), (35, D("50.00"), D("900.00")), (50, D("700.00"), D("700.00"))], key=repr
    )


def test_rerun_gives_identical_tables(spark):
    root = new_workspace(spark, "t-rerun")
    lines = stage(spark, {"insurance/x/a.csv.gz": INSURANCE_CSV.replace("\n", "\r\n")})
    first = _rows(insurance.run_pipeline(spark, lines, root), "summary", "group_key", "min_charges", "max_charges")
    second = _rows(insurance.run_pipeline(spark, lines, root), "summary", "group_key", "min_charges", "max_charges")
    assert first == second and len(first) == 8
    assert TableStore(spark, root).read("insurance_raw").count() == 7


def test_gate_names_smoker_summary_after_writing(spark):
    root = new_workspace(spark, "t-gate")
    text = "age,sex,bmi,children,smoker,region,charges\n30,f,20,0,no,r,10\n"
    with pytest.raises(ValueError, match="smoker_charges_by_region"):
        insurance.run_pipeline(spark, stage(spark, {"insurance/a.csv.gz": text}), root)
    store = TableStore(spark, root)
    assert store.read("charges_by_age").count() == 1 and store.read("smoker_charges_by_region").count() == 0


def test_games_pipeline_small(spark):
    root = new_workspace(spark, "t-games")
    out = games.run_pipeline(spark, stage(spark, {"steam/2024/a.csv.gz": "\n\n" + GAMES_CSV + "\n  \n"}), root)
    assert _rows(out, "year", "max_mr", "max_rr") == sorted([(2010, 90, 9), (2011, None, 5), (None, 60, None)], key=repr)
    store = TableStore(spark, root)
    typed_rows = store.read("games_typed")
    assert typed_rows.count() == 5
    assert typed_rows.where(F.col("positivity_ratio").isNotNull() | F.col("tags").isNotNull()).count() == 0
    assert typed_rows.where(F.col("name") == "Rock, Paper").count() == 1
    again = games.run_pipeline(spark, stage(spark, {"steam/2024/a.csv.gz": GAMES_CSV}), root)
    assert again.count() == 3 and store.read("games_typed").count() == 5


def test_header_only_games_file_gives_empty_tables(spark):
    root = new_workspace(spark, "t-empty")
    out = games.run_pipeline(spark, stage(spark, {"steam/a.csv.gz": "id,name,year\n\n"}), root)
    store = TableStore(spark, root)
    assert out.count() == 0 and store.read("games_raw").count() == 0 and store.read("games_typed").count() == 0


def test_reordered_headers_each_read_by_their_own(spark):
    root = new_workspace(spark, "t-order")
    files = {
        "insurance/a.csv.gz": "age,charges,region\n40,10,r\n",
        "insurance/b.csv.gz": "\ufeffREGION,Charges,AGE\nr,20,41\n",
        "steam/c.csv.gz": "age,charges,region\n99,99999,zz\n",
    }
    raw = insurance.load_raw(TableStore(spark, root), stage(spark, files))
    assert sorted(r.record["AGE"] for r in raw.collect()) == ["40", "41"]


def test_latest_upload_wins(spark):
    root = new_workspace(spark, "t-latest")
    old = stage(spark, {"insurance/a.csv.gz": "age,charges\n1,100\n2,200\n"}, at=T0)
    new = stage(spark, {"insurance/a.csv.gz": "age,charges\n3,300\n"}, at=T0 + dt.timedelta(days=1))
    raw = insurance.load_raw(TableStore(spark, root), old.unionByName(new))
    assert [r.record["AGE"] for r in raw.collect()] == ["3"]


def test_refresh_drops_vanished_maximum_and_failed_refresh_keeps_tables(spark):
    store = TableStore(spark, new_workspace(spark, "t-refresh"))
    cols = [n for n, _ in typed.POLICY_COLUMNS]
    rows = [("30", "f", "31", "0", "yes", "r", "100"), ("30", "f", "31", "0", "yes", "r", "900")]
    insurance.refresh(store, spark.createDataFrame(rows, cols))
    assert store.read("smoker_charges_by_region").first().max_charges == D("900.00")
    insurance.refresh(store, spark.createDataFrame(rows[:1], cols))
    assert store.read("smoker_charges_by_region").first().max_charges == D("100.00")
    with pytest.raises(PySparkException):
        insurance.refresh(store, spark.createDataFrame(rows + [("x", "f", "31", "0", "yes", "r", "5")], cols))
    assert store.read("smoker_charges_by_region").first().max_charges == D("100.00")
    assert store.read("insurance_clean").count() == 1


def test_combined_summaries_equal_separate_aggregations(spark, data_root):
    clean = typed.clean_policies(typed.type_policies(spark.read.parquet(f"{data_root}/odd/policy_records.parquet")))
    combined = summaries.charge_summaries(clean)
    for label, fn in [("smoker", summaries.smoker_charges_by_region), ("obesity", summaries.obesity_charges_by_region), ("age", summaries.charges_by_age)]:
        assert sorted(map(tuple, summaries.split_summary(combined, label).collect()), key=repr) == sorted(map(tuple, fn(clean).collect()), key=repr)


def test_age_band_floors_to_ten_year_bands(spark):
    ages = [(0,), (9,), (10,), (19,), (64,), (-1,), (-10,), (-11,), (None,)]
    df = spark.createDataFrame(ages, "age bigint").select("age", summaries.age_band().alias("band"))
    assert {r.age: r.band for r in df.collect()} == {0: 0, 9: 0, 10: 10, 19: 10, 64: 60, -1: -10, -10: -10, -11: -20, None: None}


def test_repeated_game_ids_count_rows_and_versions(spark, data_root):
    got = {r.id: (r.n_rows, r.n_versions, r.min_rr, r.max_rr) for r in games.repeated_game_ids(spark, f"{data_root}/odd").collect()}
    typed_rows = [tuple(r) for r in games.games_typed(spark, f"{data_root}/odd").collect()]
    by_id = {}
    for row in typed_rows:
        by_id.setdefault(row[0], []).append(row)
    want = {}
    for gid, rows in by_id.items():
        versions = set(rows)
        if len(versions) > 1:
            rr = [v[4] for v in versions if v[4] is not None]
            want[gid] = (len(rows), len(versions), min(rr, default=None), max(rr, default=None))
    assert got == want and want


def test_load_fails_on_a_field_over_the_limit(spark):
    from quarry.operators import ingest

    ok = stage(spark, {"insurance/a.csv.gz": "age,region\n1,abc\n"})
    assert [r.record for r in ingest.parse_records(ok, ["insurance"], max_field_chars=3).collect()] == [{"AGE": "1", "REGION": "abc"}]
    too_long = stage(spark, {"insurance/a.csv.gz": "age,region\n1,abcd\n"})
    with pytest.raises(PySparkException, match="field longer than 3 characters in insurance/a.csv.gz"):
        ingest.parse_records(too_long, ["insurance"], max_field_chars=3).collect()
