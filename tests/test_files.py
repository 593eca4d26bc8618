"""A user's own files: staged byte for byte, and read as they land."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quarry.plans.files import run_from_files
from quarry.sources.stage import read_stage_files, stage_files
from quarry.sources.tables import TableStore
from quarry.streaming.files import SUMMARIES, csv_files_stream, landed_files

# Made-up files.
HEAD = "age,sex,bmi,children,smoker,region,charges\n"
POLICIES = {
    "a b+c%20=é.csv": "﻿ \r\n" + HEAD.replace("\n", "\r\n") + "\r\n40,f,31,0,yes,north,100\r\n",
    "2024/x.csv": "charges,region,smoker,children,bmi,sex,age\n900,south,yes,2,35,m,41\n",
}
GAMES = "id,year,metacritic_rating,reviewer_rating\n1,2020,80,9\n2,,70,\n"


def _write(folder, files):
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        data = text.encode()
        path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)


def test_staged_files_are_unchanged(spark, tmp_path):
    _write(tmp_path / "in" / "insurance", POLICIES | {"notes.txt": "no data"})
    stage = str(tmp_path / "stage")
    stage_files(spark, str(tmp_path / "in"), stage)
    staged = [gzip.decompress(path.read_bytes()).decode() for path in Path(stage, "insurance").rglob("part-*.gz")]
    assert sorted(staged) == sorted(POLICIES.values())
    lines = read_stage_files(spark, stage, "insurance")
    assert {r.path for r in lines.collect()} == {f"insurance/{name}.gz" for name in POLICIES}
    _write(tmp_path / "later" / "insurance", {"2024/x.csv": "charges\n"})
    stage_files(spark, str(tmp_path / "later"), stage)
    times = {r.staged_at for r in read_stage_files(spark, stage, "insurance").where("path like '%x.csv.gz'").collect()}
    assert len(times) == 2


def test_names_are_worked_out_per_file(spark, tmp_path):
    _write(tmp_path / "in" / "insurance", POLICIES)
    stage_files(spark, str(tmp_path / "in"), str(tmp_path / "stage"))
    lines = read_stage_files(spark, str(tmp_path / "stage"), "insurance")
    plan = lines.groupBy("path", "staged_at").count()._jdf.queryExecution().executedPlan().toString()
    assert "Scan text" in plan
    assert not [step for step in ("UrlCodec", "regexp_replace", "regexp_extract") if step in plan]


def test_later_folder_replaces_files(spark, tmp_path):
    _write(tmp_path / "one" / "insurance", POLICIES)
    _write(tmp_path / "one" / "steam", {"g.csv": GAMES})
    _write(tmp_path / "two" / "insurance", {"2024/x.csv": HEAD + "41,m,20,0,yes,south,50"})
    found = run_from_files(spark, [str(tmp_path / "one"), str(tmp_path / "two")], str(tmp_path / "out")).collect()
    assert {(r.summary, r.group_key): float(r.max_charges) for r in found if r.max_charges} == {
        ("smoker", "north"): 100, ("smoker", "south"): 50, ("obesity", "north"): 100, ("age", "40"): 100, ("age", "41"): 50
    }
    assert {(r.group_key, r.max_mr, r.max_rr) for r in found if r.summary == "year"} == {("2020", 80, 9), (None, 70, None)}


def test_stream_of_landing_files(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(delivery, files):
        _write(tmp_path / "landing" / delivery, files)
        query = csv_files_stream(landed_files(spark, landing), landing, f"{root}/tables", f"{root}/checkpoint", trigger={"availableNow": True})
        query.awaitTermination()
        return {(r.summary, r.group_key): r.max_charges or r.max_mr for r in TableStore(spark, f"{root}/tables").read(SUMMARIES).collect()}

    row = "40,f,20,0,yes,{},{}\n"
    first = land("1", {"insurance/a.csv.gz": HEAD + row.format("north", 900), "insurance/b.csv.gz": HEAD + row.format("south", 5), "steam/g.csv.gz": GAMES})
    assert first == {("smoker", "north"): 900, ("smoker", "south"): 5, ("age", "40"): 900, ("year", "2020"): 80, ("year", None): 70}
    # A maximum falls and a group vanishes, also when the later file holds no line of text.
    second = land("2", {"insurance/a.csv.gz": HEAD + row.format("south", 7), "steam/g.csv.gz": " \n"})
    assert second == {("smoker", "south"): 7, ("age", "40"): 7}
    with pytest.raises(StreamingQueryException, match="cannot cast children value 'x'"):
        land("3", {"insurance/b.csv.gz": HEAD + "40,f,20,x,no,south,9999\n"})
    assert TableStore(spark, f"{root}/tables").read(SUMMARIES).where("max_charges > 7").isEmpty()
