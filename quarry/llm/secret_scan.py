"""Credentials in texts, with the parts of one credential linked to each other.

Assignments to secret-sounding names, access identifiers and long hexadecimal strings are reported where
they stand. Two kinds of weak candidates are reported only near their complements: a bare 40-character key
if an access identifier is within the same scope, and an endpoint address if both an access identifier and
a key or assigned secret are. Everything is built from SQL functions; only rows of matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import numbered, read_table

#: Characters between the starts of parts that may belong to one credential.
SCOPE = 500

#: Patterns by kind, in the order in which spans at one place are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""",
    "access": r"(AKIA[A-Z0-9]{12,}+)",
    "hex": r"([0-9a-f]{32,}+)",
    "key": r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])",
    "endpoint": r"(https?://[A-Za-z0-9.-]++(?::[0-9]++)?+)",
}
BASE_KINDS = ("assign", "access", "hex")
LEAST_SECRET = 8
_KINDS = list(PATTERNS)


def _matches(text: Column, kind: str) -> Column:
    """For each match in order: its kind, the characters since the last one, its length, and if it counts."""
    pattern = F.lit(PATTERNS[kind])
    gaps = F.split(text, PATTERNS[kind], -1)
    secrets = F.regexp_extract_all(text, pattern, F.lit(1))

    def one(match: Column, at: Column) -> Column:
        secret = F.get(secrets, at)
        counts = F.char_length(secret) >= LEAST_SECRET if kind == "assign" else F.lit(True)
        if kind == "key":
            counts = secret.rlike("[A-Z]") & secret.rlike("[a-z]") & secret.rlike("[0-9]")
        return F.struct(
            F.lit(_KINDS.index(kind)).alias("kind"),
            F.char_length(F.get(gaps, at)).cast("long").alias("gap"),
            F.char_length(match).cast("long").alias("length"),
            counts.alias("counts"),
        )

    return F.when(text.rlike(PATTERNS[kind]), F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), one))


def with_secret_spans(docs: DataFrame, text_col: str = "text", to: str = "secrets", scope: int = SCOPE) -> DataFrame:
    """``docs`` with an array of (start, kind, end) by place: code points, end exclusive.

    Null and empty texts have none. Documents are told apart by 128 bits of hashes of the whole text, so
    equal texts are searched for links once and rows may repeat ids or have none.
    """
    # The number goes first: it seeds the hash of the text, so two texts that share one key differ in the other.
    key = [F.xxhash64(F.lit(n), text_col) for n in (1, 2)]
    matches = docs.select(
        key[0].alias("_k1"),
        key[1].alias("_k2"),
        F.posexplode(F.flatten(F.array_compact(F.array(*(_matches(F.col(text_col), kind) for kind in _KINDS))))),
    )
    matches = matches.select("_k1", "_k2", "pos", "col.*").distinct()
    before = Window.partitionBy("_k1", "_k2", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    spans = matches.withColumn("end", end).filter("counts").withColumn("start", F.col("end") - F.col("length"))

    # The range frame is the interval join: each span meets all parts within the scope, but no pairs are made.
    nearby = Window.partitionBy("_k1", "_k2").orderBy("start").rangeBetween(-scope, scope)
    access, secret, address = (F.col("kind").isin([_KINDS.index(k) for k in ks]) for ks in (("access",), ("assign", "key"), ("endpoint",)))
    has_access, has_secret = (F.max(part).over(nearby) for part in (access, secret))
    linked = spans.withColumns({"has_access": has_access, "has_secret": has_secret}).filter(
        (F.col("kind") < len(BASE_KINDS)) | (F.col("has_access") & (~address | F.col("has_secret")))
    )
    names = F.array(*map(F.lit, _KINDS))
    found = linked.groupBy("_k1", "_k2").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("_found"))
    found = found.withColumn(
        "_found",
        F.transform("_found", lambda s: F.struct(s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end"))),
    )
    rows, text = numbered(docs, text_col)
    marked = rows.withColumns({f"_k{n}": F.xxhash64(F.lit(n), text) for n in (1, 2)}).join(found, ["_k1", "_k2"], "left")
    spans = F.coalesce("_found", F.array().cast(found.schema["_found"].dataType))
    kept = [(new, name) for new, name in zip(rows.columns, docs.columns) if name != to]
    return marked.select(*(F.col(new).alias(name) for new, name in kept), spans.alias(to))


def _of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the plain findings, and all spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    spans = F.col("secrets")
    return with_secret_spans(docs).select(
        "doc_id",
        *(F.size(_of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listed(_of_kind(spans, *BASE_KINDS)), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
