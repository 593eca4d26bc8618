"""Insurance pipeline: staged CSV -> raw records -> clean table -> three charge summaries -> gate.

Layers are published through a TableStore, so each table becomes visible only when complete and a
rerun over the same input republishes identical tables. The clean table is written once and the
summaries read it back: that stored boundary also makes every cast of every column run (a fused
plan would prune casts of columns no summary reads and let bad text pass unnoticed).

Job functions take ``(spark, source_dir)`` and read the source tables ``stage_lines`` or
``policy_records`` from that folder; ``root`` defaults to a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ingest, summaries, typed
from quarry.operators.quality import check_not_empty, row_counts
from quarry.sources.stage import DEFAULT_PATTERN, read_line_table, read_stage_files, stage_csv
from quarry.sources.tables import TableStore
from quarry.sources.workspace import new_workspace, read_source_table

RAW_TABLE = "insurance_raw"
CLEAN_TABLE = "insurance_clean"
SUMMARY_ORDER = ["smoker", "obesity", "age"]
POLICY_TEXT_COLUMNS = [n for n, _ in typed.POLICY_COLUMNS]


# -- pipeline steps --------------------------------------------------------------------------
def load_raw(store: TableStore, lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Replace the raw insurance table with the records of the staged insurance files."""
    records = ingest.parse_records(lines, ["insurance"], pattern).select("path", "line_no", "record", "staged_at")
    return store.replace(RAW_TABLE, records)


def write_clean(store: TableStore, policy_text: DataFrame) -> DataFrame:
    """Type, drop rows without a charge, deduplicate; publish the clean table and return it."""
    return store.replace(CLEAN_TABLE, typed.clean_policies(typed.type_policies(policy_text)))


def write_summaries(store: TableStore) -> DataFrame:
    """Publish the three summary tables from the stored clean table; returns them combined.

    The combined aggregate is computed once and checkpointed; it holds one row per group, and the
    three tables are cut from it.
    """
    combined = summaries.charge_summaries(store.read(CLEAN_TABLE)).checkpoint(eager=True)
    store.replace_all(
        {summaries.INSURANCE_SUMMARIES[label][0]: summaries.split_summary(combined, label) for label in SUMMARY_ORDER}
    )
    return combined


def summary_tables(store: TableStore) -> list[tuple[str, DataFrame]]:
    return [(summaries.INSURANCE_SUMMARIES[label][0], store.read(summaries.INSURANCE_SUMMARIES[label][0])) for label in SUMMARY_ORDER]


def gate(store: TableStore) -> DataFrame:
    """Count the three summaries; raise ValueError naming the first empty one (nothing is undone)."""
    tables = summary_tables(store)
    counts = row_counts(tables, "summary")
    return check_not_empty(counts, [name for name, _ in tables], "summary")


def published_summaries(store: TableStore) -> DataFrame:
    """The three published summaries as one table: summary, group_key, min_charges, max_charges."""
    parts = []
    for label in SUMMARY_ORDER:
        table, key, _ = summaries.INSURANCE_SUMMARIES[label]
        parts.append(store.read(table).select(F.lit(label).alias("summary"), F.col(key).cast("string").alias("group_key"), "min_charges", "max_charges"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_pipeline(spark: SparkSession, lines: DataFrame, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Whole insurance job over a line table; returns the published summaries combined."""
    store = TableStore(spark, root)
    raw = load_raw(store, lines, pattern)
    write_clean(store, typed.policy_text(raw))
    write_summaries(store)
    gate(store)
    return published_summaries(store)


def refresh(store: TableStore, policy_text: DataFrame) -> DataFrame:
    """Bring the clean table and the summaries up to date with the current raw rows.

    Parents are refreshed before children. A full recomputation is needed, because a row holding
    a minimum or maximum may have left the input. Each table is published only when complete, so a
    failing refresh leaves the previous versions readable.
    """
    write_clean(store, policy_text)
    write_summaries(store)
    return published_summaries(store)


# -- jobs --------------------------------------------------------------------------------------
def _policies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source_table(spark, source_dir, "policy_records")


def _clean_store(spark: SparkSession, source_dir: str, root: str | None, purpose: str) -> TableStore:
    store = TableStore(spark, root or new_workspace(spark, purpose))
    write_clean(store, _policies(spark, source_dir))
    return store


def insurance_raw_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Raw insurance records of the staged files: path, line_no, record."""
    store = TableStore(spark, root or new_workspace(spark, "insurance-raw"))
    raw = load_raw(store, read_line_table(spark, f"{source_dir.rstrip('/')}/stage_lines.parquet"))
    return raw.select("path", "line_no", "record")


def insurance_clean(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Clean insurance table over policy_records."""
    return _clean_store(spark, source_dir, root, "insurance-clean").read(CLEAN_TABLE)


def _published(label: str):
    def job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
        store = _clean_store(spark, source_dir, root, f"insurance-{label}")
        write_summaries(store)
        return store.read(summaries.INSURANCE_SUMMARIES[label][0])

    return job


def smoker_charges_by_region(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Lowest and highest charge of smokers (smoker = 'yes' exactly) per region."""
    return _published("smoker")(spark, source_dir, root)


def obesity_charges_by_region(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Lowest and highest charge per region among people with BMI above 30."""
    return _published("obesity")(spark, source_dir, root)


def charges_by_age(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Lowest and highest charge per exact age."""
    return _published("age")(spark, source_dir, root)


def summary_nonempty_gate(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the three summaries, then count them and fail if one is empty."""
    store = _clean_store(spark, source_dir, root, "insurance-gate")
    write_summaries(store)
    return gate(store)


def insurance_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Whole insurance job over the stage_lines table of ``source_dir``."""
    lines = read_line_table(spark, f"{source_dir.rstrip('/')}/stage_lines.parquet")
    return run_pipeline(spark, lines, root or new_workspace(spark, "insurance-run"))


def layer_row_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Row counts of every insurance layer, from raw rows to the three summaries."""
    policies = _policies(spark, source_dir)
    store = _clean_store(spark, source_dir, root, "insurance-layers")
    write_summaries(store)
    layers = [
        ("raw", policies),
        ("with_charges", typed.with_charges(typed.type_policies(policies))),
        ("clean", store.read(CLEAN_TABLE)),
    ] + [(label, store.read(summaries.INSURANCE_SUMMARIES[label][0])) for label in SUMMARY_ORDER]
    return row_counts(layers, "layer")


def policies_per_region(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Raw, charged and clean row counts per region text (NULL is a region of its own)."""
    policies = _policies(spark, source_dir)
    store = _clean_store(spark, source_dir, root, "insurance-regions")
    raw = typed.type_policies(policies).groupBy("region").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count("charges").alias("n_charged")
    )
    clean = store.read(CLEAN_TABLE).groupBy("region").agg(F.count(F.lit(1)).alias("n_clean"))
    joined = raw.join(clean, raw["region"].eqNullSafe(clean["region"]), "left")
    return joined.select(raw["region"], "n_raw", "n_charged", F.coalesce("n_clean", F.lit(0)).alias("n_clean"))


def _summary_job(keys: list[str], keep):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        clean = typed.charged_policies(_policies(spark, source_dir))  # repeated rows change no minimum or maximum
        return summaries.charge_range(clean if keep is None else clean.where(keep()), keys)

    return job


def charges_by_region(spark, source_dir):
    """Lowest and highest charge per region over all clean rows."""
    return _summary_job(["region"], None)(spark, source_dir)


def obesity_charges_by_age(spark, source_dir):
    """Lowest and highest charge per age among people with BMI above 30."""
    return _summary_job(["age"], summaries.is_obese)(spark, source_dir)


def smoker_charges_by_age(spark, source_dir):
    """Lowest and highest charge of smokers per age."""
    return _summary_job(["age"], summaries.is_smoker)(spark, source_dir)


def _obese_smoker():
    return summaries.is_smoker() & summaries.is_obese()


def obese_smoker_charges_by_region(spark, source_dir):
    """Lowest and highest charge per region of smokers with BMI above 30."""
    return _summary_job(["region"], _obese_smoker)(spark, source_dir)


def charges_by_region_and_smoker(spark, source_dir):
    """Lowest and highest charge per region and smoker text."""
    return _summary_job(["region", "smoker"], None)(spark, source_dir)


def charges_by_children(spark, source_dir):
    """Lowest and highest charge per number of children."""
    return _summary_job(["children"], None)(spark, source_dir)


def charges_by_sex(spark, source_dir):
    """Lowest and highest charge per recorded sex text."""
    return _summary_job(["sex"], None)(spark, source_dir)


def charges_by_age_band(spark, source_dir):
    """Lowest and highest charge per ten-year age band, a coarser view than exact ages.

    ``age_band`` is the first age of the band (20 holds ages 20 to 29).
    """
    clean = typed.charged_policies(_policies(spark, source_dir))
    return summaries.charge_range(clean.select(summaries.age_band().alias("age_band"), "charges"), ["age_band"])


def policy_cast_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every numeric insurance field whose text cannot be cast; reports without failing."""
    policies = _policies(spark, source_dir)
    return typed.bad_numbers(policies, typed.POLICY_COLUMNS, ["load_file", "load_line", "loaded_at"])


# Relative error target of the distinct-count sketch: 5% at 99% confidence needs a standard
# error of about 5% / 2.58, so 1% leaves a wide margin.
APPROX_RSD = 0.01


def approx_clean_policy_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct clean rows per region from a HyperLogLog++ sketch, without deduplication."""
    charged = typed.with_charges(typed.type_policies(_policies(spark, source_dir)))
    row = F.struct(*[F.col(n) for n, _ in typed.POLICY_COLUMNS])
    return charged.groupBy("region").agg(F.approx_count_distinct(row, APPROX_RSD).cast("bigint").alias("approx_rows"))


def stage_csv_write(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage policy_records as gzip CSV, then read the files back with the raw-load rules."""
    stage_root = f"{root or new_workspace(spark, 'stage')}/stage"
    stage_csv(_policies(spark, source_dir), stage_root, "insurance", POLICY_TEXT_COLUMNS)
    lines = read_stage_files(spark, stage_root, "insurance")
    records = ingest.parse_records(lines, ["insurance"])
    return typed.policy_text(records)


# -- equivalent SQL (DuckDB dialect) over the source table policy_records ------------------------
# Each statement states what the job of the same name returns; tests compare the two.
_TYPED_POLICIES = """
WITH typed AS (
  SELECT CAST(CAST(age AS DECIMAL(38,0)) AS BIGINT) AS age, sex, CAST(bmi AS DECIMAL(5,2)) AS bmi,
         CAST(CAST(children AS DECIMAL(38,0)) AS BIGINT) AS children, smoker, region,
         CAST(charges AS DECIMAL(7,2)) AS charges
  FROM policy_records),
clean AS (SELECT DISTINCT * FROM typed WHERE charges IS NOT NULL)
"""

INSURANCE_CLEAN_SQL = _TYPED_POLICIES + "SELECT * FROM clean"
SMOKER_CHARGES_BY_REGION_SQL = _TYPED_POLICIES + (
    "SELECT region, min(charges) AS min_charges, max(charges) AS max_charges FROM clean WHERE smoker = 'yes' GROUP BY region"
)
OBESITY_CHARGES_BY_REGION_SQL = _TYPED_POLICIES + (
    "SELECT region, min(charges) AS min_charges, max(charges) AS max_charges FROM clean WHERE bmi > 30 GROUP BY region"
)
CHARGES_BY_AGE_SQL = _TYPED_POLICIES + "SELECT age, min(charges) AS min_charges, max(charges) AS max_charges FROM clean GROUP BY age"
CHARGES_BY_REGION_SQL = _TYPED_POLICIES + (
    "SELECT region, min(charges) AS min_charges, max(charges) AS max_charges FROM clean GROUP BY region"
)
OBESITY_CHARGES_BY_AGE_SQL = _TYPED_POLICIES + (
    "SELECT age, min(charges) AS min_charges, max(charges) AS max_charges FROM clean WHERE bmi > 30 GROUP BY age"
)
SMOKER_CHARGES_BY_AGE_SQL = _TYPED_POLICIES + (
    "SELECT age, min(charges) AS min_charges, max(charges) AS max_charges FROM clean WHERE smoker = 'yes' GROUP BY age"
)
OBESE_SMOKER_CHARGES_BY_REGION_SQL = _TYPED_POLICIES + (
    "SELECT region, min(charges) AS min_charges, max(charges) AS max_charges FROM clean "
    "WHERE smoker = 'yes' AND bmi > 30 GROUP BY region"
)
CHARGES_BY_REGION_AND_SMOKER_SQL = _TYPED_POLICIES + (
    "SELECT region, smoker, min(charges) AS min_charges, max(charges) AS max_charges FROM clean GROUP BY region, smoker"
)
CHARGES_BY_CHILDREN_SQL = _TYPED_POLICIES + (
    "SELECT children, min(charges) AS min_charges, max(charges) AS max_charges FROM clean GROUP BY children"
)
CHARGES_BY_AGE_BAND_SQL = _TYPED_POLICIES + (
    "SELECT age - ((age % 10) + 10) % 10 AS age_band, min(charges) AS min_charges, max(charges) AS max_charges "
    "FROM clean GROUP BY age_band"
)
CHARGES_BY_SEX_SQL = _TYPED_POLICIES + "SELECT sex, min(charges) AS min_charges, max(charges) AS max_charges FROM clean GROUP BY sex"
POLICIES_PER_REGION_SQL = _TYPED_POLICIES + """,
raw AS (SELECT region, count(*) AS n_raw, count(charges) AS n_charged FROM typed GROUP BY region),
cl AS (SELECT region, count(*) AS n_clean FROM clean GROUP BY region)
SELECT raw.region, n_raw, n_charged, coalesce(n_clean, 0) AS n_clean
FROM raw LEFT JOIN cl ON raw.region IS NOT DISTINCT FROM cl.region"""
_SUMMARIES = """,
s AS (SELECT 'smoker' AS summary, region AS group_key, min(charges) AS min_charges, max(charges) AS max_charges
      FROM clean WHERE smoker = 'yes' GROUP BY region
      UNION ALL
      SELECT 'obesity', region, min(charges), max(charges) FROM clean WHERE bmi > 30 GROUP BY region
      UNION ALL
      SELECT 'age', CAST(age AS VARCHAR), min(charges), max(charges) FROM clean GROUP BY age)
"""
INSURANCE_SUMMARIES_SQL = _TYPED_POLICIES + _SUMMARIES + "SELECT * FROM s"
LAYER_ROW_COUNTS_SQL = _TYPED_POLICIES + _SUMMARIES + """
SELECT 'raw' AS layer, count(*) AS row_count FROM policy_records
UNION ALL SELECT 'with_charges', count(*) FROM typed WHERE charges IS NOT NULL
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT summary, count(*) FROM s GROUP BY summary"""
SUMMARY_NONEMPTY_GATE_SQL = _TYPED_POLICIES + _SUMMARIES + """
SELECT 'smoker_charges_by_region' AS summary, count(*) FILTER (WHERE summary = 'smoker') AS row_count FROM s
UNION ALL SELECT 'obesity_charges_by_region', count(*) FILTER (WHERE summary = 'obesity') FROM s
UNION ALL SELECT 'charges_by_age', count(*) FILTER (WHERE summary = 'age') FROM s"""
_BAD = (
    "SELECT load_file, load_line, loaded_at, '{c}' AS column_name, {c} AS value FROM policy_records "
    "WHERE {c} IS NOT NULL AND (NOT regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "OR TRY_CAST({c} AS {t}) IS NULL)"
)
POLICY_CAST_CHECK_SQL = "\nUNION ALL\n".join(
    _BAD.format(c=c, t=t)
    for c, t in [("age", "DECIMAL(38,0)"), ("bmi", "DECIMAL(5,2)"), ("children", "DECIMAL(38,0)"), ("charges", "DECIMAL(7,2)")]
)
