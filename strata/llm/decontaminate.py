"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items meet where they share a window of words; the
windows' hashes are joined as tables, so neither side has to fit in memory.
Each pair that shares enough windows is then tiled: the longest common run of
words is marked again and again, never using a word twice, and found by
Karp-Rabin hashes of all runs of a length.  An item whose words are mostly
covered by such tiles leaked into the document, also when its passages stand in
another order there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from strata.workspace import run_dir, table_path

# Shortest run of words that counts as copied, and the share of an item's words
# in such runs from which the item counts as leaked.
MIN_MATCH = 5
MIN_COVERAGE = 0.5

_WORDS = re.compile(r"\w+").findall
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

Tile = tuple[int, int, int]  # first word in the document, in the item, words
TILE = StructType().add("doc_word", IntegerType()).add("item_word", IntegerType()).add("words", IntegerType())


def words_of(text: str | None) -> list[str]:
    return _WORDS((text or "").lower())


class Words:
    """A text's words as numbers, of which those in a tile are used up.  Words
    numbered 0 are foreign to the other text and never free."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.used = ids, ids == 0
        powers = np.cumprod(np.full(len(ids), _BASE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ids * powers)])
        self.shifts = np.cumprod(np.full(len(ids), _INVERSE, np.uint64))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and Karp-Rabin hash of every run of ``length`` free words."""
        used = np.concatenate([[0], np.cumsum(self.used)])
        first = np.flatnonzero(used[length:] == used[:-length])
        return first, (self.sums[first + length] - self.sums[first]) * self.shifts[first]


def mark(doc: Words, item: Words, length: int) -> list[Tile]:
    """Use up the common runs of ``length`` words, from the document's start on;
    each takes the first free place in the item."""
    places = defaultdict(list)
    first, hashes = item.runs(length)
    for place, value in zip(first[::-1].tolist(), hashes[::-1].tolist()):
        places[value].append(place)
    first, in_doc = doc.runs(length)
    shared = np.isin(in_doc, hashes)
    tiles = []
    for start, value in zip(first[shared].tolist(), in_doc[shared].tolist()):
        free = places[value]
        while free and not doc.used[start]:
            place = free.pop()
            taken = item.used[place] or item.used[place + length - 1]
            if not taken and np.array_equal(doc.ids[start : start + length], item.ids[place : place + length]):
                doc.used[start : start + length] = item.used[place : place + length] = True
                tiles.append((start, place, length))
    return tiles


def tile(doc_words: Sequence[str], item_words: Sequence[str], size: int = MIN_MATCH) -> list[Tile]:
    """Greedy tiling with runs of at least ``size`` words, longest first.

    Ties go to the earlier place in the document, then in the item.  The longest
    length left is found by bisection, so equal runs are never paired.
    """
    known = {word: i for i, word in enumerate(dict.fromkeys(item_words), 1)}
    doc = Words(np.array([known.get(word, 0) for word in doc_words], np.uint64))
    item = Words(np.array([known[word] for word in item_words], np.uint64))
    longest = min(len(doc_words), len(item_words))
    tiles: list[Tile] = []
    while longest >= size:
        low, high = size - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(item.runs(middle)[1], doc.runs(middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low >= size:
            tiles += mark(doc, item, low)
        longest = low - 1
    return tiles


def window_hashes(text: str | None) -> np.ndarray:
    """Hash of every window of ``MIN_MATCH`` words."""
    words = words_of(text)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(0, len(ids) - MIN_MATCH + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(MIN_MATCH):
        hashes = hashes * np.uint64(_BASE) + ids[i : i + n]
    return hashes.view(np.int64)


def once(udf: Callable[..., Column]) -> Callable[..., Column]:
    """``udf`` evaluated once a row.  Spark evaluates a deterministic one again
    wherever its result is used, each time in a Python worker of its own."""
    return udf.asNondeterministic()


@once
@F.arrow_udf(ArrayType(LongType()))
def windows(texts: pa.Array) -> pa.Array:
    hashes = [window_hashes(text.as_py()) for text in texts]
    ends = np.cumsum([0, *map(len, hashes)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *hashes])))


@once
@F.pandas_udf(ArrayType(TILE))
def tiles(texts: pd.Series, items: pd.Series) -> pd.Series:
    found = (tile(words_of(text), words_of(item)) for text, item in zip(texts, items))
    return pd.Series([[dict(zip(TILE.names, t)) for t in each] for each in found], dtype=object)


def text_key(text: str = "text") -> Column:
    """Key under which ``leaked_items`` lists a text; null for a null text."""
    return F.unhex(F.md5(text))


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) leaked into the texts of ``docs``.

    One row per different text and item: ``leaked_key`` (the text's
    ``text_key``), ``item_id``, ``coverage`` (share of the item's words in
    tiles) and ``tiles``.  Only ``text`` is read from ``docs``.  Copies of a
    document are compared once; equal items are all reported, exactly repeated
    benchmark rows once.  Null and empty texts and items of fewer than
    ``MIN_MATCH`` words match nothing; an empty table gives no rows.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = run_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(text_key().alias("leaked_key"), "text")
    items = benchmark.select(text_key().alias("item_key"), "item_id", "text")
    item_texts = items.select("item_key", "text").distinct()
    hashed = item_texts.select("item_key", windows("text").alias("windows"))
    seeds = hashed.select("item_key", (F.size("windows") + MIN_MATCH - 1).alias("words"), F.explode("windows").alias("window"))
    # A stored table has a known size, by which Spark chooses to broadcast it or not.
    seeds = stored(seeds.groupBy("item_key", "words", "window").agg(F.count("*").alias("places")), "benchmark_windows")

    met = texts.select("leaked_key", F.explode(windows("text")).alias("window")).join(seeds, "window").distinct()
    # A shared window covers at most its own words at each of its places in the item.
    pairs = met.groupBy("leaked_key", "item_key", "words").agg(F.sum("places").alias("places"))
    pairs = stored(pairs.filter(F.col("places") * MIN_MATCH >= min_coverage * F.col("words")).drop("places"), "benchmark_pairs")

    compared = texts.join(pairs.select("leaked_key").distinct(), "leaked_key", "left_semi").dropDuplicates(["leaked_key"])
    tiled = (
        pairs.join(compared, "leaked_key")
        .join(item_texts.withColumnRenamed("text", "item"), "item_key")
        .select("leaked_key", "item_key", "words", tiles("text", "item").alias("tiles"))
        .withColumn("coverage", F.aggregate("tiles", F.lit(0), lambda total, t: total + t["words"]) / F.col("words"))
        .filter(F.col("coverage") >= min_coverage)
    )
    named = tiled.join(items.select("item_key", "item_id").distinct(), "item_key")
    return stored(named.select("leaked_key", "item_id", "coverage", "tiles"), "benchmark_leaks")


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Rows of ``docs`` whose ``text`` holds no benchmark item, unchanged."""
    leaks = leaked_items(docs, benchmark, min_coverage).select("leaked_key").distinct()
    return docs.join(leaks, text_key() == F.col("leaked_key"), "left_anti")


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document and benchmark item that leaked into it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    leaks = leaked_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    found = docs.select("doc_id", text_key().alias("leaked_key")).join(leaks, "leaked_key")
    return found.select("doc_id", "item_id", "coverage", F.size("tiles").alias("n_tiles"), "tiles")
