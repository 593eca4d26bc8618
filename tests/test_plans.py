"""Physical plan checks: work stays in the JVM, filters reach the scan, no sort for header finding."""

from quarry.operators import ingest, summaries, typed
from quarry.sources.stage import matches_dataset


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_runs_in_the_jvm_and_prunes_the_scan(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/stage_lines.parquet")
    stats = _plan(ingest.upload_stats(lines.where(matches_dataset(["insurance"]))))
    assert "HashAggregate" in stats and "SortAggregate" not in stats
    assert "StringStartsWith(path,insurance/)" in stats
    records = _plan(ingest.parse_records(lines, ["insurance"]))
    assert "BroadcastHashJoin" in records
    assert "Python" not in records and "ArrowEval" not in records


def test_summary_pushes_filter_and_prunes_columns(spark, data_root, tmp_path_factory):
    policies = spark.read.parquet(f"{data_root}/sf0.001/policy_records.parquet")
    folder = str(tmp_path_factory.mktemp("clean"))
    typed.clean_policies(typed.type_policies(policies)).write.mode("overwrite").parquet(folder)
    plan = _plan(summaries.smoker_charges_by_region(spark.read.parquet(folder)))
    assert "EqualTo(smoker,yes)" in plan
    assert "ReadSchema: struct<smoker:string,region:string,charges:decimal(7,2)>" in plan
    assert "partial_min" in plan


def test_clean_deduplicates_with_partial_aggregation(spark, data_root):
    policies = spark.read.parquet(f"{data_root}/sf0.001/policy_records.parquet")
    plan = _plan(typed.clean_policies(typed.type_policies(policies)))
    assert plan.count("HashAggregate") == 2
    assert "Python" not in plan


def test_combined_summaries_scan_clean_once(spark, data_root):
    policies = spark.read.parquet(f"{data_root}/sf0.001/policy_records.parquet")
    clean = typed.clean_policies(typed.type_policies(policies))
    plan = _plan(summaries.charge_summaries(clean))
    assert plan.count("FileScan parquet") == 1


def test_field_size_check_aggregates_without_sorting(spark, data_root):
    from quarry.plans import stage_reports

    plan = _plan(stage_reports.field_size_check(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
