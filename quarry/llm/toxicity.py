"""Toxicity scores: gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned from labelled texts too: words and word beginnings that toxic texts hold far more
often than chance allows, in whatever language. Labels for the trees are never seen by the lexicon that
makes their features (each half of the examples gets the lexicon of the other half), and the calibration
uses examples that the trees have not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import numbered, read_table, stored

#: Labelled texts to learn from at most; beyond it a share of them is taken by a hash of the id.
MAX_EXAMPLES = 20_000
#: Lexicon entries at most, the most telling first, and how telling they must be: half the G statistic
#: of "as common in toxic as in other texts"; chance gives 8 or more once in some 10,000 entries.
MAX_ENTRIES = 5_000
LEAST_EVIDENCE = 8.0
#: Leading characters that make up a word's beginning.
STEM = 4
#: Words between an entry of the lexicon and a pronoun that count as close.
NEAR = 5

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".split()
)
#: Characters often put in place of letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi", "*._-'")

_WORD = re.compile(r"[^\W_]+(?:[*@$!._'-]+[^\W_]+)*")
_DISGUISED = re.compile(r"(?=.*[^\W\d_]).*[\d*@$!._]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass(frozen=True)
class Lexicon:
    """Weights (log odds) of whole words and of word beginnings."""

    words: dict[str, float]
    stems: dict[str, float]


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Dense features of a whole text; all zero for a null or empty one."""
    text = text or ""
    words = _WORD.findall(text.lower())
    n, size = max(1, len(words)), max(1, len(text))
    whole = [i for i, word in enumerate(words) if word in lexicon.words]
    stems = [i for i, word in enumerate(words) if word[:STEM] in lexicon.stems]
    disguised = [word for word in words if not word.isalpha() and _DISGUISED.match(word)]
    uncovered = sum(word.translate(LOOKALIKES) in lexicon.words for word in disguised)
    weights = [lexicon.words[words[i]] for i in whole] + [lexicon.stems[words[i][:STEM]] for i in stems]
    hits = {*whole, *stems}
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    raw = text.encode("utf-8", "surrogatepass")
    return [
        math.log1p(len(words)),
        len(whole) / n,
        len(stems) / n,
        math.log1p(len(hits)),
        sum(weights) / n,
        max(weights, default=0.0),
        addressed / n,
        (len(raw) - len(raw.translate(None, _CAPITALS))) / size,
        (len(raw) - len(raw.translate(None, _PUNCTUATION))) / size,
        (text.count("!") + text.count("?")) / size,
        len(disguised) / n,
        math.log1p(uncovered),
    ]


def _feature_column(text: Column, lexicons: list[Lexicon], which: Column | None = None) -> Column:
    """Features as a vector; ``which`` selects the lexicon of each row."""

    @F.arrow_udf("array<double>")
    def dense(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        rows = zip(texts, numbers.to_pylist(), strict=True)
        return pa.array([features(t.as_py(), lexicons[k]) for t, k in rows], pa.list_(pa.float64()))

    return array_to_vector(dense(text, F.lit(0) if which is None else which))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each half and label a word or beginning occurs; counted per batch first."""
    for batch in batches:
        counts: Counter = Counter()
        for text, half, toxic in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            words = set(_WORD.findall((text or "").lower()))
            stems = {word[:STEM] for word in words if len(word) > STEM}
            counts.update((half, toxic, False, word) for word in words)
            counts.update((half, toxic, True, stem) for stem in stems)
        keys = list(counts)
        kinds = (pa.int32(), pa.int32(), pa.bool_(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([key[i] for key in keys], kind) for i, kind in enumerate(kinds)), pa.array(counts.values(), pa.int64())],
            names=["half", "toxic", "is_stem", "entry", "n"],
        )


def _surprise(n: Column, expected: Column) -> Column:
    return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)


def learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """From examples (text, half, toxic): the lexicons of half 1, of half 0 and of both."""
    totals = {(r.half, r.toxic): r["count"] for r in examples.groupBy("half", "toxic").count().collect()}
    counts = examples.select("text", "half", "toxic").mapInArrow(
        _count_words, "half int, toxic int, is_stem boolean, entry string, n long"
    )
    entries = stored(
        counts.groupBy("is_stem", "entry")
        .agg(*(F.sum(F.expr(f"if(half = {h} and toxic = {t}, n, 0)")).alias(f"n{h}{t}") for h in (0, 1) for t in (0, 1)))
        .filter("n01 + n11 > 2"),
        "word-counts",
    )
    lexicons = []
    for halves in ((1,), (0,), (0, 1)):
        toxic, clean = (sum((F.col(f"n{h}{t}") for h in halves), F.lit(0)) for t in (1, 0))
        all_toxic, all_clean = (max(1, sum(totals.get((h, t), 0) for h in halves)) for t in (1, 0))
        share = all_toxic / (all_toxic + all_clean)
        both = toxic + clean
        evidence = _surprise(toxic, both * share) + _surprise(clean, both * (1 - share))
        weight = F.log((toxic + 0.5) / all_toxic) - F.log((clean + 0.5) / all_clean)
        found = (
            entries.select("is_stem", "entry", evidence.alias("evidence"), weight.alias("weight"))
            .filter((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("weight") > 1))
            .orderBy(F.desc("evidence"), "is_stem", "entry")
            .limit(MAX_ENTRIES)
            .collect()
        )
        lexicons.append(Lexicon(*({r.entry: r.weight for r in found if r.is_stem == stem} for stem in (False, True))))
    return lexicons


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model; without both kinds of examples only ``constant`` is set."""

    constant: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text", to: str = "toxicity") -> DataFrame:
        """``docs`` with a score from 0 to 1: the calibrated chance that a text is toxic."""
        if self.trees is None:
            return docs.withColumn(to, F.lit(self.constant))
        rows = docs.withColumn("_toxicity_features", _feature_column(docs[text_col], [self.lexicon]))
        rows = _with_tree_score(self.trees, rows)
        rows = self.calibration.transform(rows)
        return rows.withColumn(to, F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0))).select(
            *(c for c in docs.columns if c != to), to
        )


def _with_tree_score(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("_tree_score", vector_to_array("_tree_chances")[1])


def fit(examples: DataFrame) -> ToxicityModel:
    """Learn from examples with columns id, text and toxic (0 or 1)."""
    digest = F.xxhash64("id")
    labelled = stored(
        examples.select(
            "text",
            F.col("toxic").cast("int").alias("toxic"),
            F.pmod(digest, F.lit(2)).cast("int").alias("half"),
            F.pmod(F.shiftright(digest, 1), F.lit(4)).cast("int").alias("quarter"),
        ),
        "toxicity-examples",
    )
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(constant=float(next(iter(counts), 0)))
    lexicons = learn_lexicons(labelled)
    vectors = _feature_column(F.col("text"), lexicons, F.col("half")).alias("_toxicity_features")
    rows = stored(labelled.select("toxic", "quarter", vectors), "toxicity-features")
    fitted, held = rows.filter("quarter > 0"), rows.filter("quarter = 0")
    if min(part.select("toxic").distinct().count() for part in (fitted, held)) < 2:
        fitted = held = rows  # too few examples to set some aside
    learner = GBTClassifier(featuresCol="_toxicity_features", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1)
    learner.setPredictionCol("_tree_label").setRawPredictionCol("_tree_margins").setProbabilityCol("_tree_chances")
    trees = learner.fit(fitted)
    calibration = IsotonicRegression(featuresCol="_tree_score", labelCol="toxic", predictionCol="_calibrated").fit(
        _with_tree_score(trees, held)
    )
    return ToxicityModel(counts[1] / sum(counts.values()), lexicons[2], trees, calibration)


def is_held_out(id_col: Column) -> Column:
    """A fifth of all ids, by checksum: their labels are for measuring, never for learning."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def labelled_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Examples (id, text, toxic) from labels (doc_id, toxic) outside the held-out fifth.

    Labels other than 0 and 1 are left out; a document with several labels counts as toxic if one is 1.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    usable = usable.groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_examples / max(1, usable.count()))
    chosen = usable.filter(F.pmod(F.xxhash64("id", F.lit("example")), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return texts.join(F.broadcast(chosen), "id")  # about max_examples pairs of numbers at most


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those whose score reaches the threshold; all columns kept.

    Null texts are scored as empty ones; repeated rows are scored alike.
    """
    model = fit(labelled_examples(docs, labels))
    rows, text = numbered(docs, "text")
    kept = model.score(rows, text, to="_toxicity").filter(F.col("_toxicity") < threshold)
    return kept.select(*rows.columns).toDF(*docs.columns)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from the labels outside the held-out fifth."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit(labelled_examples(docs, read_table(spark, source_dir, "labels")))
    return model.score(docs, to="score").select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
