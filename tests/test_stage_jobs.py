"""Stage jobs against the plain-Python statement of the rules, on the small and the odd tables."""

import datetime
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.plans import stage_reports
from tests.bruteforce import parse_upload, read_uploads, split_lenient

FOLDERS = ["sf0.001", "odd"]


def _expected(data_root, folder):
    uploads = read_uploads(f"{data_root}/{folder}/stage_lines.parquet")
    return {k: parse_upload(v, split_lenient) for k, v in uploads.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_headers(spark, data_root, folder):
    want = {(p, h[0], tuple(h[1])) for (p, _), h in _expected(data_root, folder).items() if h}
    got = {(r.path, r.header_line_no, tuple(r.names)) for r in stage_reports.file_headers(spark, f"{data_root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_fields(spark, data_root, folder):
    want = Counter((p, n, tuple(f)) for (p, _), h in _expected(data_root, folder).items() if h for n, f, _ in h[2])
    got = Counter((r.path, r.line_no, tuple(r.fields)) for r in stage_reports.split_fields(spark, f"{data_root}/{folder}").collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_fields(spark, data_root, folder):
    want = Counter(
        (p.split("/")[0], p, n, k, v) for (p, _), h in _expected(data_root, folder).items() if h for n, _, rec in h[2] for k, v in rec.items()
    )
    got = Counter(tuple(r) for r in stage_reports.record_fields(spark, f"{data_root}/{folder}").collect())
    assert got == want


def test_field_size_check(spark, data_root):
    want = {}
    for (p, _), lines in read_uploads(f"{data_root}/sf0.001/stage_lines.parquet").items():
        parsed = parse_upload(lines, split_lenient)
        if not parsed:
            continue
        best = (len(max(parsed[1], key=len, default="")), parsed[0])
        for n, fields, _ in parsed[2]:
            size = len(max(fields, key=len, default=""))
            if size > best[0]:
                best = (size, n)
        want[p] = best
    got = {r.path: (r.max_field_chars, r.longest_line_no) for r in stage_reports.field_size_check(spark, f"{data_root}/sf0.001").collect()}
    assert got == want


def test_field_size_limit_fails_naming_the_file(spark, data_root):

    with pytest.raises(PySparkException, match="insurance/|steam/"):
        stage_reports.field_size_check(spark, f"{data_root}/sf0.001", max_field_chars=5).collect()


def test_key_fill_and_unused_keys(spark, data_root):
    exp = _expected(data_root, "sf0.001")
    totals, present = Counter(), Counter()
    for (p, _), h in exp.items():
        if h:
            ds = p.split("/")[0]
            for _, _, rec in h[2]:
                totals[ds] += 1
                for k in rec:
                    present[(ds, k)] += 1
    got = {(r.dataset, r.key): (r.n_present, r.n_records) for r in stage_reports.key_fill_counts(spark, f"{data_root}/sf0.001").collect()}
    assert got == {k: (v, totals[k[0]]) for k, v in present.items()}
    known = {k for ds, keys in stage_reports.KNOWN_KEYS.items() for k in ((ds, x) for x in keys)}
    unused = {(r.dataset, r.key): r.n_records for r in stage_reports.unused_record_keys(spark, f"{data_root}/sf0.001").collect()}
    assert unused == {k: v for k, v in present.items() if k not in known}


def test_header_layouts_count_every_file(spark, data_root):
    layouts = stage_reports.header_layouts(spark, f"{data_root}/sf0.001").collect()
    files = stage_reports.file_headers(spark, f"{data_root}/sf0.001").collect()
    assert sum(r.n_files for r in layouts) == len(files)
    assert {(r.path.split("/")[0], tuple(r.names)) for r in files} == {(r.dataset, tuple(r.names)) for r in layouts}


def test_partition_parse_takes_one_header_per_partition(spark):
    rows = [  # invented lines in two partitions; the second begins in the middle of a file
        (0, 0, "insurance/a.csv.gz", 1, " "),
        (0, 1, "insurance/a.csv.gz", 2, "\ufeffage,note,Age"),
        (0, 2, "insurance/a.csv.gz", 3, '1,"x"y,"a ""b"", c"\r'),
        (1, 7, "insurance/a.csv.gz", 4, "k,l"),
        (1, 8, "insurance/a.csv.gz", 5, '"open, 2'),
        (1, 9, "insurance/b.csv.gz", 1, "age,,z"),
    ]
    lines = spark.createDataFrame(rows, "partition_id int, row long, path string, line_no long, line string")
    lines = lines.withColumn("staged_at", F.lit("2024-01-01").cast("timestamp"))
    parsed = stage_reports.parse_by_partition(lines)
    assert "Python" not in parsed._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.partition_id, r.path, r.line_no, r.record) for r in parsed.collect()) == [
        (0, "insurance/a.csv.gz", 3, {"NOTE": "xy", "AGE": 'a "b", c'}),
        (1, "insurance/a.csv.gz", 5, {"K": "open, 2"}),
        (1, "insurance/b.csv.gz", 1, {"K": "age"}),
    ]


def test_long_field_fails_on_any_line_and_when_counted(spark, tmp_path):
    at = datetime.datetime(2024, 1, 1)
    rows = [("insurance/a.csv.gz", at, 1, "age"), ("insurance/a.csv.gz", at, 2**32 + 5, "9" * 500), ("insurance/a.csv.gz", at, 2**33, "9" * 500)]
    spark.createDataFrame(rows, "path string, staged_at timestamp, line_no long, line string").write.parquet(f"{tmp_path}/stage_lines.parquet")
    found = stage_reports.field_size_check(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("insurance/a.csv.gz", 500, 2**32 + 5)]
    with pytest.raises(PySparkException, match="insurance/a"):
        stage_reports.field_size_check(spark, str(tmp_path), max_field_chars=100).count()


def test_header_is_the_first_line_with_text(spark):
    from quarry.operators import ingest

    rows = [
        ("insurance/a.csv", 1, "2024-01-01", "  "),
        ("insurance/a.csv", 2, "2024-01-01", ""),
        ("insurance/a.csv", 3, "2024-01-01", "AGE,SEX"),
        ("insurance/a.csv", 4, "2024-01-01", "19,female"),
        ("insurance/b.csv", 1, "2024-01-01", "AGE\r"),
        ("insurance/c.csv", 1, "2024-01-01", " "),
        ("insurance/c.csv", 2, "2024-01-01", "\r"),
        ("insurance/d.csv", 1, "2024-01-02", ""),
        ("insurance/d.csv", 2, "2024-01-02", "X"),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no long, staged_at string, line string").selectExpr(
        "path", "line_no", "cast(staged_at as timestamp) as staged_at", "line"
    )
    assert {(r.path, r.header_line_no) for r in ingest.upload_stats(lines).collect()} == {("insurance/a.csv", 3), ("insurance/b.csv", 1), ("insurance/c.csv", None), ("insurance/d.csv", 2)}


def test_text_behind_a_closing_quote(spark, tmp_path):
    # A made-up upload.
    text = ["id,odd,name", '1,"x"y,z', '2,"x"y"z,w', '3,"a""b",c']
    rows = [("steam/2024/01/01/a.csv.gz", i + 1, line) for i, line in enumerate(text)]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    lines.withColumn("staged_at", F.lit("2024-01-01").cast("timestamp")).write.parquet(f"{tmp_path}/stage_lines.parquet")
    fields = {r.line_no: r.fields for r in stage_reports.split_fields(spark, str(tmp_path)).collect()}
    assert fields == {2: ["1", "xy", "z"], 3: ["2", 'xy"z', "w"], 4: ["3", 'a"b', "c"]}
    assert {(r.line_no, r.value) for r in stage_reports.record_fields(spark, str(tmp_path)).collect() if r.key == "ODD"} == {(2, "xy"), (3, 'xy"z'), (4, 'a"b')}
    assert [(r.max_field_chars, r.longest_line_no) for r in stage_reports.field_size_check(spark, str(tmp_path)).collect()] == [(4, 1)]
    assert [(r.key, r.n_records) for r in stage_reports.unused_record_keys(spark, str(tmp_path)).collect()] == [("ODD", 3)]
