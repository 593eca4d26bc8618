"""Language identification by compression.

Each language has a dictionary: pieces of its texts, which zstandard can refer to while it encodes another text. A text
is encoded with every dictionary and belongs to the language that makes it smallest. It is encoded in short parts, so
that it gains from the dictionary all along and not from its own repetitions. Case, digits and marks are left out.
A narrow margin between the two smallest sizes says that the answer is not to be relied on.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import read_table

#: A dictionary is made of at most this many pieces of this many characters, each from another text.
PIECES = 160
PIECE_CHARS = 200
#: How hard zstandard looks for matches; fast levels miss the short ones that tell languages apart.
LEVEL = 5
#: Bytes that are encoded together.
PART_BYTES = 1024
#: Share of its size by which a text must be smaller in its language than in the next one to be accepted.
LEAST_MARGIN = 0.01
UNKNOWN = "und"


class Language(NamedTuple):
    """A language with its number of labelled texts and its dictionary."""

    name: str
    n_docs: int
    dictionary: bytes


def letters(text: Column) -> Column:
    """The words of a text in lower case between single spaces, '' for null."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+", " "))


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[Language, ...]:
    """The languages of labelled texts, the most common first.

    Rows without a language or a text are ignored. About four times PIECES texts of each language are drawn by
    their hash, copies count once, and PIECES of them give a piece from a place that the hash sets.
    """
    text, lang = F.col(text_col), F.col(lang_col)
    labelled = docs.where(lang.isNotNull() & text.isNotNull()).select(lang.alias("lang"), text.alias("text"))
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n_docs"))
    share = F.lit(4.0 * PIECES) / F.col("n_docs")
    drawn = labelled.withColumn("h", F.xxhash64("text")).join(F.broadcast(counts), "lang")
    drawn = drawn.where(F.pmod("h", F.lit(1 << 30)) < share * (1 << 30))
    start = F.pmod(F.col("h"), F.greatest(F.length("text") - PIECE_CHARS, F.lit(1))).cast("int") + 1
    pieces = drawn.select("lang", "n_docs", "h", letters(F.substring("text", start, F.lit(PIECE_CHARS))).alias("piece")).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.reverse(F.hex("h")), "piece"))
    kept = pieces.where("piece <> ''").withColumn("place", place).where(F.col("place") <= PIECES)
    joined = F.array_join(F.array_sort(F.collect_list("piece")), " ").alias("dictionary")
    languages = [Language(r.lang, r.n_docs, r.dictionary.encode()) for r in kept.groupBy("lang", "n_docs").agg(joined).collect()]
    return tuple(sorted(languages, key=lambda language: (-language.n_docs, language.name)))


@lru_cache(maxsize=1)
def _compressors(languages: tuple[Language, ...]) -> list[zstandard.ZstdCompressor]:
    compressors = []
    for language in languages:
        words = zstandard.ZstdCompressionDict(language.dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False))
    return compressors


def encoded_sizes(text: str, languages: tuple[Language, ...]) -> np.ndarray:
    """Bytes of a text encoded with the dictionary of each language."""
    data = text.encode("utf-8", "surrogatepass")
    parts = [data[at : at + PART_BYTES] for at in range(0, len(data), PART_BYTES)]
    return np.array([sum(len(compressor.compress(part)) for part in parts) for compressor in _compressors(languages)])


def identify(text: str, languages: tuple[Language, ...]) -> tuple[str, float, bool]:
    """(language, score, accepted) of a text as ``letters`` gives it; of equally small ones the most common language."""
    if not text or not languages:
        return UNKNOWN, 0.0, False
    sizes = encoded_sizes(text, languages)
    best, *others = np.sort(sizes)
    accepted = not others or others[0] - best >= max(1, LEAST_MARGIN * others[0])
    return languages[int(sizes.argmin())].name, float(1 / np.exp2(np.maximum(best - sizes, -60.0)).sum()), bool(accepted)


def with_language(docs: DataFrame, languages: tuple[Language, ...], text_col: str = "text", to: str = "language") -> DataFrame:
    """``docs`` with a struct column: lang, score (0 to 1), accepted (false where the margin is narrow).

    Null texts and texts without a letter are UNKNOWN with score 0, as are all if no language was learned. Rows are
    independent of each other; an existing column named ``to`` is replaced.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def find(texts: pa.Array) -> pa.Array:
        found = [identify(text.as_py(), languages) for text in texts]
        names, scores, accepted = zip(*found, strict=True) if found else ((), (), ())
        columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
        return pa.StructArray.from_arrays(columns, names=["lang", "score", "accepted"])

    return docs.withColumn(to, find(letters(docs[text_col])))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    languages = fit(docs.where(~F.col("held_out")))
    found = with_language(docs.drop("lang"), languages)
    return found.select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )
