"""Staging CSV files: round trip through the raw-load rules, replacement, refusal of line breaks."""

import gzip
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from quarry.operators import ingest, typed
from quarry.plans.insurance import POLICY_TEXT_COLUMNS, run_pipeline
from quarry.sources.stage import current_staging, read_stage_files, stage_csv, stage_file
from quarry.sources.workspace import new_workspace


def _read_back(spark, root):
    records = ingest.parse_records(read_stage_files(spark, root, "insurance"), ["insurance"])
    return Counter(tuple(r) for r in typed.policy_text(records).collect())


def test_round_trip_of_odd_records(spark, data_root):
    policies = spark.read.parquet(f"{data_root}/odd/policy_records.parquet").select(*POLICY_TEXT_COLUMNS)
    root = f"{new_workspace(spark, 't-stage')}/stage"
    folder = stage_csv(policies, root, "insurance", POLICY_TEXT_COLUMNS, rows_per_file=1000)
    assert folder == current_staging(spark, root, "insurance")
    files = {r[0] for r in read_stage_files(spark, root, "insurance").select("path").distinct().collect()}
    assert len(files) > 1 and all(f.startswith("insurance/") and f.endswith(".csv.gz") for f in files)
    assert _read_back(spark, root) == Counter(tuple(r) for r in policies.collect())


def test_staging_again_replaces_what_loads_read(spark):
    root = f"{new_workspace(spark, 't-stage')}/stage"
    first = spark.createDataFrame([("1", "a")], "age string, sex string")
    second = spark.createDataFrame([("2", " b "), ("3", 'say "hi", x')], "age string, sex string")
    stage_csv(first, root, "insurance", ["age", "sex"])
    stage_csv(second, root, "insurance", ["age", "sex"])
    lines = read_stage_files(spark, root, "insurance")
    records = ingest.parse_records(lines, ["insurance"]).collect()
    assert sorted((r.record["AGE"], r.record["SEX"]) for r in records) == [("2", " b "), ("3", 'say "hi", x')]


def test_line_break_is_refused(spark):
    root = f"{new_workspace(spark, 't-stage')}/stage"
    # A made-up value with an embedded line break.
    bad = spark.createDataFrame([("1", "two\nlines")], "age string, sex string")
    with pytest.raises(PySparkException, match="line break"):
        stage_csv(bad, root, "insurance", ["age", "sex"])
    assert current_staging(spark, root, "insurance") is None


def test_line_numbers_exact_when_a_file_is_split(spark):
    root = f"{new_workspace(spark, 't-split')}/stage"
    n = 5000
    text = spark.createDataFrame([("id,name",)] + [(f"{i},row {i}",) for i in range(1, n)], "value string")
    text.coalesce(1).write.text(f"{root}/insurance/2024/01/01")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_stage_files(spark, root, "insurance", pattern=r".*\.txt")
        assert lines.rdd.getNumPartitions() > 1
        got = sorted((r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(1, "id,name")] + [(i + 1, f"{i},row {i}") for i in range(1, n)]


def test_existing_files_to_summaries(spark, tmp_path):
    # Made-up policies: one plain file, one gzip file with other columns first, one staged from a table.
    root = f"{new_workspace(spark, 't-stage')}/stage"
    columns = ["age", "sex", "bmi", "children", "smoker", "region", "charges"]
    row = ("40", "male", "31.5", "0", "yes", "north", "300.5")
    stage_csv(spark.createDataFrame([row], columns), root, "insurance", columns)
    (tmp_path / "a.csv").write_text("age,sex,bmi,children,smoker,region,charges\n41,female,20,1,yes,north,100\n")
    with gzip.open(tmp_path / "b.csv.gz", "wt") as file:
        file.write("charges,region,smoker,children,bmi,sex,age\n900,south,yes,2,35,male,41\n")
    staged = stage_file(spark, str(tmp_path / "a.csv"), root, "insurance")
    assert staged.endswith("/insurance/a.csv.gz")
    stage_file(spark, str(tmp_path / "b.csv.gz"), f"{root}/insurance", "insurance")  # a folder of the same name
    with pytest.raises(Exception, match="already exists"):
        stage_file(spark, str(tmp_path / "a.csv"), root, "insurance")

    got = run_pipeline(spark, read_stage_files(spark, root, "insurance"), f"{root}-tables").collect()
    smokers = {r.group_key: (float(r.min_charges), float(r.max_charges)) for r in got if "smoker" in r.summary}
    assert smokers == {"north": (100.0, 300.5), "south": (900.0, 900.0)}


def test_uploaded_file_may_be_named_like_a_staging(spark, tmp_path):
    (tmp_path / "staged-2024.csv").write_text("A,B\n1,2\n")
    root = str(tmp_path / "stage")
    stage_file(spark, str(tmp_path / "staged-2024.csv"), root, "insurance")
    stage_csv(spark.createDataFrame([("3",)], "a string"), root, "insurance", ["a"])
    lines = {row.line for row in read_stage_files(spark, root, "insurance").collect()}
    assert {"A,B", "1,2", "3"} <= {line.replace('"', "") for line in lines}
