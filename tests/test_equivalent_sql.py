"""Jobs over policy_records, game_records and stage_lines against their equivalent SQL in DuckDB."""

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from quarry.plans import games, insurance, stage_reports

CASES = [
    (insurance.insurance_clean, insurance.INSURANCE_CLEAN_SQL),
    (insurance.smoker_charges_by_region, insurance.SMOKER_CHARGES_BY_REGION_SQL),
    (insurance.obesity_charges_by_region, insurance.OBESITY_CHARGES_BY_REGION_SQL),
    (insurance.charges_by_age, insurance.CHARGES_BY_AGE_SQL),
    (insurance.charges_by_region, insurance.CHARGES_BY_REGION_SQL),
    (insurance.obesity_charges_by_age, insurance.OBESITY_CHARGES_BY_AGE_SQL),
    (insurance.smoker_charges_by_age, insurance.SMOKER_CHARGES_BY_AGE_SQL),
    (insurance.obese_smoker_charges_by_region, insurance.OBESE_SMOKER_CHARGES_BY_REGION_SQL),
    (insurance.charges_by_region_and_smoker, insurance.CHARGES_BY_REGION_AND_SMOKER_SQL),
    (insurance.charges_by_children, insurance.CHARGES_BY_CHILDREN_SQL),
    (insurance.charges_by_sex, insurance.CHARGES_BY_SEX_SQL),
    (insurance.charges_by_age_band, insurance.CHARGES_BY_AGE_BAND_SQL),
    (insurance.policies_per_region, insurance.POLICIES_PER_REGION_SQL),
    (insurance.layer_row_counts, insurance.LAYER_ROW_COUNTS_SQL),
    (insurance.summary_nonempty_gate, insurance.SUMMARY_NONEMPTY_GATE_SQL),
    (insurance.policy_cast_check, insurance.POLICY_CAST_CHECK_SQL),
    (games.games_typed, games.GAMES_TYPED_SQL),
    (games.distinct_games, games.DISTINCT_GAMES_SQL),
    (games.ratings_by_year, games.RATINGS_BY_YEAR_SQL),
    (games.play_times_by_year, games.PLAY_TIMES_BY_YEAR_SQL),
    (games.positivity_range_by_year, games.POSITIVITY_RANGE_BY_YEAR_SQL),
    (games.rating_range_by_year, games.RATING_RANGE_BY_YEAR_SQL),
    (games.games_per_year, games.GAMES_PER_YEAR_SQL),
    (games.games_nonempty_gate, games.GAMES_NONEMPTY_GATE_SQL),
    (games.repeated_game_ids, games.REPEATED_GAME_IDS_SQL),
    (games.game_cast_check, games.GAME_CAST_CHECK_SQL),
    (stage_reports.stage_scan, stage_reports.STAGE_SCAN_SQL),
    (stage_reports.staged_upload_versions, stage_reports.STAGED_UPLOAD_VERSIONS_SQL),
    (stage_reports.late_upload_report, stage_reports.LATE_UPLOAD_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def duckdb_result(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["stage_lines", "policy_records", "game_records"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_equivalent_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    cols, want = duckdb_result(path, sql)
    assert df.columns == cols
    assert got == want


def test_approx_count_within_five_percent(spark, data_root):
    path = f"{data_root}/sf0.01"
    exact = {r.region: r.n_clean for r in insurance.policies_per_region(spark, path).collect()}
    approx = {r.region: r.approx_rows for r in insurance.approx_clean_policy_count(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n
