"""Toxicity scores: boosted trees over a few dense features of a text.

The features are densities of offensive words and word stems (learned from
labelled documents), how close they stand to a second-person pronoun, and the
rates of capitals, exclamation and obfuscated spelling.  Isotonic regression
turns the trees' output into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.workspace import run_dir, table_path

# Labelled documents used for learning, chosen by a hash of their id.
MAX_LABELLED = 20_000

STEM_LENGTHS = (4, 5, 6)
SECOND_PERSON = frozenset(
    "you your yours yourself ye u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
_PLAIN = str.maketrans("0134578@$!|", "oieastbasii")
_OBFUSCATED = re.compile(r"[^\W\d_][*@$!|0-9.]+[^\W\d_]|(.)\1{3}")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")

# Bits of a word's mark.
STRONG, MILD, PERSON, CAPITALS, LOUD, ODD, MASKED = (1 << i for i in range(7))

FEATURES = (
    "strong", "strong_density", "mild", "mild_density", "near_person", "capitals", "loud", "odd", "masked", "log_words"
)


class WordMarks(dict):
    """Marks of words, worked out once per word and kept (bounded)."""

    def __init__(self, strong: frozenset[str], mild: frozenset[str], keep: int = 300_000):
        super().__init__()
        self.strong, self.mild, self.keep = strong, mild, keep

    def _listed(self, word: str) -> int:
        forms = [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]
        return STRONG * any(f in self.strong for f in forms) | MILD * any(f in self.mild for f in forms)

    def __missing__(self, token: str) -> int:
        word = _EDGES.sub("", token).lower()
        mark = self._listed(word)
        if word in SECOND_PERSON:
            mark |= PERSON
        if len(token) > 2 and token.isupper():
            mark |= CAPITALS
        if "!" in token or "?" in token:
            mark |= LOUD
        if _OBFUSCATED.search(token):
            mark |= ODD
            if not mark & STRONG and self._listed(re.sub(r"[\W_]", "", token.lower().translate(_PLAIN))) & STRONG:
                mark |= MASKED
        if len(self) >= self.keep:
            self.clear()
        self[token] = mark
        return mark


def features(text: str | None, marks: WordMarks) -> tuple[float, ...]:
    """The values of ``FEATURES``; all zero for an empty or null text."""
    codes = np.array(list(map(marks.__getitem__, (text or "").split())), np.int64)
    n = max(1, len(codes))
    count = {bit: int(np.count_nonzero(codes & bit)) for bit in (STRONG, MILD, CAPITALS, LOUD, ODD, MASKED)}
    hits, near = np.flatnonzero(codes & (STRONG | MASKED)), 0.0
    persons = np.flatnonzero(codes & PERSON)
    if len(hits) and len(persons):
        at = np.searchsorted(persons, hits)
        gap = np.minimum(abs(persons[np.minimum(at, len(persons) - 1)] - hits), abs(persons[np.maximum(at - 1, 0)] - hits))
        near = float((gap <= 5).sum()) / n
    return (
        float(count[STRONG]), count[STRONG] / n, float(count[MILD]), count[MILD] / n, near,
        count[CAPITALS] / n, count[LOUD] / n, count[ODD] / n, float(count[MASKED]), math.log1p(len(codes)),
    )


def word_forms(text: Column) -> Column:
    """Distinct words and word stems (marked ``*``) of a text."""
    words = F.array_distinct(F.split(F.lower(text), r"[\s\p{Punct}]+"))

    def stems(n: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    return F.array_distinct(F.concat(words, *map(stems, STEM_LENGTHS)))


def lexicons(counts: pd.DataFrame, toxic: int, clean: int) -> tuple[frozenset[str], frozenset[str]]:
    """(strong, mild) word forms by how much likelier toxic documents hold them.

    ``counts`` has ``form`` and the number of documents of either kind with it.
    """
    a, b = counts["toxic"] / max(1, toxic), counts["clean"] / max(1, clean)
    pooled = (counts["toxic"] + counts["clean"]) / max(1, toxic + clean)
    error = np.sqrt(pooled * (1 - pooled) * (1 / max(1, toxic) + 1 / max(1, clean))) + 1e-12
    sure = ((a - b) / error > 4) & (counts["toxic"] >= 3)
    lift = a / (b + 0.5 / max(1, clean))
    return frozenset(counts["form"][sure & (lift >= 20)]), frozenset(counts["form"][sure & (lift >= 4) & (lift < 20)])


def _with_features(rows: DataFrame, text: str, lists: list[tuple[frozenset[str], frozenset[str]]], half: Column) -> DataFrame:
    """``rows`` with the features as vector ``_features``, using the lists at
    position ``half``."""

    @F.pandas_udf("array<double>")
    def values(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        marks = [WordMarks(*pair) for pair in lists]
        for texts, halves in batches:
            yield pd.Series([features(t, marks[h]) for t, h in zip(texts, halves)], dtype=object)

    listed = rows.withColumn("_values", values(F.col(text), half))
    named = listed.select("*", *[F.col("_values")[i].alias(f"_f{i}") for i in range(len(FEATURES))])
    inputs = [f"_f{i}" for i in range(len(FEATURES))]
    return VectorAssembler(inputCols=inputs, outputCol="_features").transform(named).drop("_values", *inputs)


@dataclass
class ToxicityModel:
    """``trees`` and ``calibration`` are None when the labels hold one class
    only; the score is then ``prior``."""

    lists: tuple[frozenset[str], frozenset[str]]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float

    def score(self, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """``docs`` with a column ``score`` from 0 to 1; null texts count as
        empty, other columns pass unless they bear the new column's name."""
        if self.trees is None:
            return docs.withColumn(score, F.lit(self.prior))
        rows = _with_features(docs, text, [self.lists], F.lit(0))
        rows = _raw(self.trees, rows)
        result = self.calibration.transform(rows)
        return result.withColumn(score, F.col("_calibrated")).select(*dict.fromkeys([*docs.columns, score]))


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("_raw", vector_to_array("_probability")[1]).drop("_probability", "_margin", "_class")


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) of ``docs``.

    Words are listed from one half of the sample and counted in the other, so
    that the trees do not trust words seen in a single document.
    """
    spark = docs.sparkSession
    chosen = (
        labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    path = run_dir(spark, "toxicity_sample")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_labelled rows
    sample.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")).write.parquet(path)
    sample = spark.read.parquet(path)

    sizes = {(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    toxic, clean = ([sizes.get((h, t), 0) for h in (0, 1)] for t in (1, 0))
    if not sum(toxic) or not sum(clean):
        return ToxicityModel((frozenset(), frozenset()), None, None, float(sum(toxic) > 0))

    number = {(h, t): F.count(F.when((F.col("half") == h) & (F.col("toxic") == t), 1)).alias(f"n{h}{t}") for h in (0, 1) for t in (0, 1)}
    counted = (
        sample.select("half", "toxic", F.explode(word_forms(F.col("text"))).alias("form")).groupBy("form").agg(*number.values())
        .filter((F.col("n01") + F.col("n11") >= 3) & ((F.col("n01") + F.col("n11")) * sum(clean) > 2 * (F.col("n00") + F.col("n10")) * sum(toxic)))
        .toPandas()  # forms of the bounded sample
    )

    def learned(*halves: int) -> tuple[frozenset[str], frozenset[str]]:
        table = pd.DataFrame({
            "form": counted["form"],
            "toxic": sum(counted[f"n{h}1"] for h in halves),
            "clean": sum(counted[f"n{h}0"] for h in halves),
        })
        return lexicons(table, sum(toxic[h] for h in halves), sum(clean[h] for h in halves))

    path = run_dir(spark, "toxicity_features")
    rows = _with_features(sample, "text", [learned(1), learned(0)], F.col("half"))
    rows.select("doc_id", F.col("toxic").cast("double").alias("label"), "_features").write.parquet(path)
    rows = spark.read.parquet(path).coalesce(1)  # a few numbers per labelled document
    trees = GBTClassifier(
        featuresCol="_features", labelCol="label", predictionCol="_class", maxDepth=3, maxIter=8, stepSize=0.4, seed=7
    ).setProbabilityCol("_probability").setRawPredictionCol("_margin")
    aside = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(4)) == 0
    model = trees.fit(rows.filter(~aside))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_calibrated")
    return ToxicityModel(learned(0, 1), model, calibration.fit(_raw(model, rows.filter(aside))), sum(toxic) / (sum(toxic) + sum(clean)))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, never used for learning."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def trained(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The model learned from the labelled documents that are not held out."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).filter(~held_out())
    return fit(spark.read.parquet(table_path(sf_dir, "documents")), labels)


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    scored = trained(spark, sf_dir).score(docs)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
