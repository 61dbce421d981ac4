"""Approximate nearest neighbours by a forest of hash prefixes.

A tree gives every vector a 64-bit string, a bit for its side of a random
hyperplane, and keeps the strings sorted.  A query descends to the longest
prefix it shares with any string, in all trees; the trees then give up one bit
at a time together until they hold enough candidates, which are compared.

The sorted strings of a tree are cut into pieces of about equal size.  A prefix
is a range of strings, so a query visits only the pieces that its range meets.
Where to cut, and how far each query ascends, is read from the strings of a
bounded sample; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.workspace import run_dir, table_path

TREES = 24
# Candidates of all trees together (a vector may be found by several) for n
# vectors: EFFORT * n ** GROWTH, and room for the nearest in every tree.  The
# share of vectors compared falls as n grows.  Set for vectors without any close
# neighbours, the hardest case.
EFFORT = 3.0
GROWTH = 0.83
# Vectors whose strings tell where to cut and how far to ascend, and strings a piece.
SAMPLE = 32_768
PIECE = 8_192


def strings(vectors: np.ndarray, tree: int) -> np.ndarray:
    """Each vector's hash string in ``tree``, first bit highest."""
    planes = np.random.default_rng([tree, vectors.shape[1]]).standard_normal((vectors.shape[1], 64))
    return np.packbits(vectors @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)


@dataclass
class Forest:
    """What is known of the trees over ``n`` vectors of one dimension: per tree
    the sorted strings of a sample, and the first string of every piece but the
    first."""

    n: int
    known: list[np.ndarray]
    cuts: list[np.ndarray]

    @classmethod
    def of(cls, sample: np.ndarray, n: int, trees: int = TREES, piece: int = PIECE) -> Forest:
        known = [np.sort(strings(sample, t)) for t in range(trees)]
        places = np.arange(1, min(-(-n // piece), len(sample))) * len(sample) // max(1, -(-n // piece))
        return cls(n, known, [np.unique(k[places]) for k in known])

    def ranges(self, vectors: np.ndarray, want: float) -> tuple[np.ndarray, np.ndarray]:
        """First and last string, by tree and query, of the longest prefixes of
        one length that hold about ``want`` candidates in all trees together."""
        asked = np.stack([strings(vectors, t) for t in range(len(self.known))])
        free = np.array([2**bits - 1 for bits in range(65)], np.uint64)[:, None]
        total = np.zeros((65, len(vectors)))
        for known, own in zip(self.known, asked):
            total += np.searchsorted(known, own | free, side="right") - np.searchsorted(known, own & ~free)
        size = sum(map(len, self.known))
        enough = total >= min(size, want * size / max(1, self.n * len(self.known)))
        level = free[np.argmax(enough, axis=0), 0]
        return asked & ~level, asked | level


def compared(index: pd.DataFrame, asked: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The ``keep`` best candidates of each query in one piece of a tree, by
    cosine of the packed vectors (within about 0.00001)."""
    out = []
    if len(index) and len(asked):
        own = index["string"].to_numpy().view(np.uint64)
        order = np.argsort(own, kind="stable")
        own, places = own[order], index["place"].to_numpy()[order]
        vectors, wanted = _unpacked(index["packed"])[order], _unpacked(asked["packed"])
        low = np.searchsorted(own, asked["low"].to_numpy().view(np.uint64))
        high = np.searchsorted(own, asked["high"].to_numpy().view(np.uint64), side="right")
        for key, vector, a, b in zip(asked["asked"], wanted, low, high):
            near = vectors[a:b] @ vector
            best = np.argpartition(-near, keep)[:keep] if len(near) > keep else np.arange(len(near))
            out.append(pd.DataFrame({"asked": key, "place": places[a:b][best], "near": near[best]}))
    return pd.concat(out) if out else pd.DataFrame({"asked": [], "place": [], "near": []})


def _usable(rows: DataFrame) -> DataFrame:
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    return rows.select("vec_id", value.alias("vector")).filter(usable).dropDuplicates()


def _directions(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _packed(directions: np.ndarray) -> list[bytes]:
    """Directions in 16 bits a component, the largest taking the whole range."""
    whole = directions * (32767 / np.abs(directions).max(axis=1, keepdims=True))
    return [row.tobytes() for row in np.rint(whole).astype(np.int16)]


def _unpacked(packed: pd.Series) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), np.int16).reshape(len(packed), -1).astype(np.float32)
    return rows / np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1, keepdims=True)).astype(np.float32)


def _forests(index: DataFrame) -> dict[int, Forest]:
    """A forest per dimension, from a sample of about ``SAMPLE`` vectors."""
    sizes = {r["size"]: r["count"] for r in index.groupBy("size").count().collect()}
    share = SAMPLE / max(1, sum(sizes.values()))
    sample = (index if share >= 1 else index.sample(share, seed=3)).select("size", "vector").toPandas()
    drawn = {size: _directions(rows["vector"]) for size, rows in sample.groupby("size")}
    return {size: Forest.of(drawn.get(size, np.zeros((0, size))), n) for size, n in sizes.items()}


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, effort: float = EFFORT) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    nearest ``vectors`` found for each of ``queries`` (``vec_id``,
    ``embedding``), by cosine in double precision, ties to the smaller id.

    Vectors that are null or zero or hold null or non-finite components take no
    part; vectors of different dimension are never compared.  Of rows that
    repeat both id and vector one is used; other columns are ignored.  An empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    # Equal vectors are indexed once: of their ids, only the smallest can be
    # among the nearest k, besides the query's own.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    index_path, asked_path = run_dir(spark, "vectors"), run_dir(spark, "query_vectors")
    kept = _usable(vectors).withColumn("nth", first).filter(F.col("nth") <= k + 1)
    grouped = kept.groupBy("vector").agg(F.collect_list("vec_id").alias("ids"))
    grouped.select(F.monotonically_increasing_id().alias("place"), F.size("vector").alias("size"), "*").write.parquet(index_path)
    wanted = _usable(queries)
    distinct = wanted.select("vector").distinct()
    distinct.select(F.monotonically_increasing_id().alias("asked"), F.size("vector").alias("size"), "*").write.parquet(asked_path)
    index, asked = spark.read.parquet(index_path), spark.read.parquet(asked_path)
    forests = _forests(index)

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                directions = _directions(rows["vector"])
                packed = _packed(directions)
                for tree, cuts in enumerate(forests[size].cuts):
                    own = strings(directions, tree)
                    yield pd.DataFrame({
                        "size": size, "tree": tree, "piece": np.searchsorted(cuts, own, side="right"),
                        "place": rows["place"].to_numpy(), "string": own.view(np.int64), "packed": packed,
                    })

    def ascended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                if size not in forests:
                    continue
                forest, directions = forests[size], _directions(rows["vector"])
                want = effort * forest.n**GROWTH + 2 * (k + 1) * len(forest.known)
                packed = np.array(_packed(directions), object)
                for tree, (low, high) in enumerate(zip(*forest.ranges(directions, want))):
                    start, end = (np.searchsorted(forest.cuts[tree], s, side="right") for s in (low, high))
                    times = end - start + 1
                    of = np.repeat(np.arange(len(rows)), times)
                    yield pd.DataFrame({
                        "size": size, "tree": tree,
                        "piece": np.arange(len(of)) - np.repeat(np.cumsum(times) - times - start, times),
                        "asked": rows["asked"].to_numpy()[of], "low": low[of].view(np.int64), "high": high[of].view(np.int64),
                        "packed": packed[of],
                    })

    keys = ["size", "tree", "piece"]
    pieces = index.select("place", "size", "vector").mapInPandas(
        indexed, "size int, tree int, piece int, place long, string long, packed binary"
    )
    visits = asked.mapInPandas(ascended, "size int, tree int, piece int, asked long, low long, high long, packed binary")
    keep = 4 * (k + 1)
    found = pieces.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(
        lambda a, b: compared(a, b, keep), "asked long, place long, near float"
    )
    nearest = Window.partitionBy("asked").orderBy(F.desc("near"), "place")
    best = found.groupBy("asked", "place").agg(F.max("near").alias("near"))
    best = best.withColumn("nth", F.row_number().over(nearest)).filter(F.col("nth") <= keep)

    def length(v: str) -> Column:
        return F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))

    dot = F.aggregate(F.zip_with("vector", "other", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    scored = (
        best.join(asked.drop("size"), "asked").join(index.select("place", "ids", F.col("vector").alias("other")), "place")
        .select("vector", F.explode("ids").alias("vec_id"), (dot / (length("vector") * length("other"))).alias("score"))
    )
    pairs = wanted.withColumnRenamed("vec_id", "query_id").join(scored, "vector").filter("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return search(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
