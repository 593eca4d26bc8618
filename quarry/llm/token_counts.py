"""Exact token counts of a corpus for every context limit, from one histogram of encoded lengths.

All documents are encoded once and counted by length. Sums over the longer lengths then answer, for any
limit: how many documents exceed it, how many tokens there are, and how many are left if each document
is cut at the limit. The histogram has at most as many rows as the longest document has tokens.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import encoder, ranks_path
from quarry.llm.storage import read_table, stored

#: Neighbouring lengths that are summed in one task.
BLOCK = 1024


def length_histogram(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """(n_tokens, n_docs) for every encoded length; null and empty texts have length 0."""

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        encode = encoder(path)
        return pa.array([len(encode(text.as_py() or "")) for text in texts], pa.int64())

    return docs.select(n_tokens(docs[text_col]).alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, taken as the context limit.

    docs_over and tokens_over are of longer documents; truncated_tokens is what is left when every
    document is cut at the limit; share_within is the share of documents that fit, so the smallest limit
    with share_within >= q is the q-quantile. Between two rows truncated_tokens grows by docs_over of the
    lower row for each further token. An empty histogram gives an empty table.
    """
    lengths = stored(histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "token-lengths")
    tokens = F.col("n_tokens") * F.col("n_docs")
    blocks = lengths.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum(tokens).alias("block_tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("block_docs").over(everything).alias("total_docs"),
        F.sum("block_tokens").over(everything).alias("total_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = lengths.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        (F.col("later_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_over"),
        (F.col("later_tokens") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("tokens_over"),
        "total_docs",
        "total_tokens",
    )
    return over.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        "docs_over",
        "tokens_over",
        (F.col("total_tokens") - F.col("tokens_over") + F.col("n_tokens") * F.col("docs_over")).alias("truncated_tokens"),
        (1 - F.col("docs_over") / F.col("total_docs")).alias("share_within"),
        "total_docs",
        "total_tokens",
    )


def token_limits(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals, length quantiles and truncated totals of all documents for every context limit."""
    return limit_table(length_histogram(read_table(spark, source_dir, "documents"), ranks_path(tokenizer_dir)))
