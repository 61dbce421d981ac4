"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two sets of n and at most L members with at least ``threshold`` similarity
differ in at most U = (n + L)(1-t)/(1+t) members.  Sets are grouped in size
bands; in a band the hash space is cut into segments that tolerate 0 or 1
differing members.  A segment without tolerance is indexed by its subset; one
with tolerance also by the subset's one-deletion neighbours.

By the pigeonhole principle a set agrees with any similar one on a segment where
it has members, as long as its filled segments can absorb more than U differing
members.  Only the few sets whose members lie too unevenly for that are indexed
by their empty segments too, so documents do not meet merely because both have
nothing somewhere.  The number of segments and of tolerant ones is decided per
band by cost.

Sets that share an index entry are compared exactly.  Equal sets are one node
throughout, so copies are never paired; see ``near_duplicates`` for groups of
near copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.encoder import exact_keys
from strata.llm.perfect_hash import mix
from strata.workspace import run_dir, table_path

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_WORDS = 4  # 64 bits each, in the shortest sketch


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; an empty or null text has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(ids))
    n = len(ids) - size + 1
    hashes = np.full(n, size, np.uint64)
    for i in range(size):
        hashes = hashes * _BASE + ids[i : i + n]
    return np.unique(mix(hashes.view(np.int64), 0))


def most_differing(size: int, top: int, threshold: float) -> int:
    """Members in which a set of ``size`` can differ from a similar one of up to ``top``."""
    return math.floor((size + min(top, size / threshold)) * (1 - threshold) / (1 + threshold) + 1e-9)


@dataclass
class Band:
    """Index of sets up to ``top`` members: borders of the segments in hash
    space, of which the first ``tolerant`` allow one differing member."""

    smallest: int
    top: int
    borders: np.ndarray
    tolerant: int


def allocate(differ: int, top: int, sets: int) -> tuple[int, int]:
    """(segments, tolerant ones) for at most ``differ`` differing members.

    The cost is the index entries of a set plus the sets it meets by chance
    because both are too uneven and hold nothing (or one member, with tolerance)
    in a segment.  Members fall into segments like a Poisson process.
    """

    def cost(choice: tuple[int, int]) -> float:
        segments, tolerant = choice
        mean = top / segments
        none, one = math.exp(-mean), mean * math.exp(-mean)
        plain, double = 1 - none, 2 - 2 * none - one
        spread = (segments - tolerant) * plain * none + tolerant * (4 - 4 * none - 3 * one - double**2)
        spare = (segments - tolerant) * plain + tolerant * double - differ - 0.5
        uneven = math.erfc(spare / math.sqrt(2 * spread + 1e-9)) / 2
        entries = segments - tolerant + tolerant * (1 + mean)
        return entries + sets * uneven**2 * none**2 * (segments + tolerant * 2 * mean)

    most = (differ + 1) // 2
    tolerances = sorted({most * i // 16 for i in range(17)})
    return min(((math.ceil((differ + 1 - k) * (1 + i / 20)), k) for k in tolerances for i in range(41)), key=cost)


def bands(threshold: float, largest: int, sets: int) -> list[Band]:
    """Bands for sets of up to ``largest`` members.  A band also takes the sets
    below it that can be similar to one inside."""
    out, low = [], 1
    while low <= largest:
        top = max(low, math.ceil(low / threshold**2) - 1)
        segments, tolerant = allocate(most_differing(top, top, threshold), top, sets)
        borders = np.array([i * 2**64 // segments for i in range(1, segments)], np.uint64)
        out.append(Band(math.ceil(low * threshold - 1e-9), top, borders, tolerant))
        low = top + 1
    return out


def signatures(members: np.ndarray, index: list[Band], threshold: float) -> np.ndarray:
    """Index entries of a set in every band that takes it."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members.view(np.int64), 1), dtype=np.uint64)])
    found = []
    for number, band in enumerate(index):
        if band.smallest > len(members):
            break
        differ = most_differing(len(members), band.top, threshold)
        if len(members) > band.top or not differ:
            continue  # no differing member allowed: equal sets are one node already
        cuts = np.concatenate([[0], np.searchsorted(members, band.borders), [len(members)]])
        held = np.diff(cuts)
        subsets = sums[cuts[1:]] - sums[cuts[:-1]]
        salt = mix(np.arange(len(subsets)) + (number << 32), 2)
        absorbed = np.minimum(held, np.where(np.arange(len(held)) < band.tolerant, 2, 1)).sum()
        uneven = absorbed <= differ
        found.append((subsets + salt)[(held > 0) | uneven])
        if band.tolerant:
            each = np.repeat(np.arange(band.tolerant), held[: band.tolerant])
            one = sums[1 : len(each) + 1] - sums[: len(each)]
            found.append((subsets[each] - one + salt[each])[(held[each] > 1) | uneven])
    return mix(np.concatenate(found).view(np.int64), 3).view(np.int64) if found else np.zeros(0, np.int64)


def odd_sketch(members: np.ndarray) -> np.ndarray:
    """Parity of the members per bit: two sets' sketches differ in at most as
    many bits as the sets in members.  The length is a power of two that grows
    with the set; a sketch twice as long folds onto a shorter one by XOR."""
    bits = 64 * _SKETCH_WORDS
    while bits < len(members):
        bits *= 2
    counts = np.bincount((mix(members.view(np.int64), 4) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts % 2 == 1).view(np.int64)


def _shingled(docs: DataFrame, path: str, size: int, threshold: float) -> DataFrame:
    """Per document its set's size, node (the hash of the set), sketch and
    signatures; a node met before in the same partition leaves out the last two."""
    sets = docs.count()

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        index: list[Band] = []
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = []
                for text in part["text"]:
                    members = shingle_set(text, size)
                    node = int(np.uint64(xxhash.xxh3_64_intdigest(members.tobytes())).view(np.int64)) if len(members) else None
                    if not index or index[-1].top * threshold < len(members):
                        index = bands(threshold, 2 * len(members) + 1000, sets)
                    new = node is not None and node not in seen
                    seen.add(node)
                    rows.append((len(members), node, *((odd_sketch(members), signatures(members, index, threshold)) if new else (None, None))))
                # As objects: a null among them would turn the numbers into floats.
                out = pd.DataFrame(rows, columns=["n", "node", "sketch", "signatures"], dtype=object)
                yield out.assign(doc_id=pd.Series(exact_keys(part["doc_id"]), dtype=object))

    docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(shingled, "n long, node long, sketch array<long>, signatures array<long>, doc_id long").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _members(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node`` and its set for the ``wanted`` documents (``doc_id``)."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = [shingle_set(t, size) for t in batch["text"].iloc[at : at + 500]]
                yield pd.DataFrame({
                    "node": [int(np.uint64(xxhash.xxh3_64_intdigest(m.tobytes())).view(np.int64)) for m in found],
                    "members": [m.view(np.int64) for m in found],
                })

    rows = docs.join(wanted, "doc_id", "left_semi").select("text")
    return rows.mapInPandas(sets, "node long, members array<long>").dropDuplicates(["node"])


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``u``, ``v``) whose sets reach ``threshold``, exactly."""
    a = sets.select(F.col("node").alias("u"), F.col("members").alias("a"))
    b = sets.select(F.col("node").alias("v"), F.col("members").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    percent = round(threshold * 100)
    enough = 100 * both >= percent * (F.size("a") + F.size("b") - both)
    return pairs.join(a, "u").join(b, "v").filter(enough).select("u", "v")


def _may_be_similar(a: str, b: str, threshold: float) -> Column:
    """Whether sizes and sketches of ``a`` and ``b`` allow ``threshold``."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    shorter = F.when(n <= m, F.col(f"{a}.sketch")).otherwise(F.col(f"{b}.sketch"))
    longer = F.when(n <= m, F.col(f"{b}.sketch")).otherwise(F.col(f"{a}.sketch"))

    def differing(word: Column, at: Column) -> Column:
        folded = F.coalesce(F.get(longer, at + F.size(shorter)), F.lit(0).cast("long"))
        return F.bit_count(word.bitwiseXOR(F.get(longer, at)).bitwiseXOR(folded))

    bits = F.aggregate(F.transform(shorter, differing), F.lit(0), lambda total, x: total + x)
    return (F.least(n, m) >= F.greatest(n, m) * threshold - 1e-6) & (bits <= (n + m) * ((1 - threshold) / (1 + threshold)) + 1e-6)


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``
    (``doc_id``, ``text``): the smallest ``doc_id`` reachable over pairs whose
    shingle sets have at least ``threshold`` Jaccard similarity (in whole
    percent).

    Documents without words link with nothing.  Within an index entry, all sets
    are first compared with the one that shares most entries, which joins a
    group of near copies in one step.  Sets still apart afterwards are compared
    with all others there; only pairs known to be connected are left out.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = run_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shingled = _shingled(docs, run_dir(spark, "shingle_sets"), size, threshold)
    nodes = shingled.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.first("sketch", ignorenulls=True).alias("sketch")
    )

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        used = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
        # Stored first, so that Spark knows its size and need not shuffle texts for a short list.
        wanted = stored(nodes.join(used, "node", "left_semi").select("doc_id"), f"{name}_documents")
        return stored(similar(pairs, _members(docs, wanted, size), threshold), name)

    entry = Window.partitionBy("entry")
    entries = shingled.select("node", F.explode("signatures").alias("entry"))
    shared = entries.withColumns({"low": F.min("node").over(entry), "high": F.max("node").over(entry)})
    shared = stored(shared.filter("low != high").select("entry", "node").distinct(), "shared_entries")

    counted = shared.withColumn("k", F.count(F.lit(1)).over(entry))
    weight = counted.groupBy("node").agg(F.sum("k").alias("weight"))
    central = shared.join(weight, "node").groupBy("entry").agg(F.max(F.struct("weight", "node"))["node"].alias("v"))
    pairs = shared.join(central, "entry").select(F.col("node").alias("u"), "v").filter("u != v").distinct()
    described = nodes.select("node", "n", "sketch")
    pairs = pairs.join(described.alias("a"), F.col("u") == F.col("a.node")).join(described.alias("b"), F.col("v") == F.col("b.node"))
    links = linked(stored(pairs.filter(_may_be_similar("a", "b", threshold)).select("u", "v"), "central_pairs"), "links")
    roots = components(links)

    # An entry of two sets is settled: one of them was the central one.
    apart = counted.filter("k > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = apart.withColumns({"low": F.min("root").over(entry), "high": F.max("root").over(entry)}).filter("low != high")
    apart = stored(apart.select("entry", "node", "root"), "entries_apart")
    largest = (
        apart.groupBy("entry", "root").count().groupBy("entry").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
    )
    open_sets = apart.join(largest, "entry").join(described, "node")
    a, b = open_sets.filter("root != main").alias("a"), open_sets.alias("b")
    open_ = (
        (F.col("a.entry") == F.col("b.entry")) & (F.col("a.root") != F.col("b.root"))
        & ((F.col("b.root") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))) & _may_be_similar("a", "b", threshold)
    )
    rest = a.join(b, open_).select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct()
    more = linked(stored(rest, "open_pairs"), "more_links")

    if more.isEmpty():
        final = roots
    else:
        final = components(links.unionByName(more))
    groups = nodes.join(final, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_node = groups.join(smallest, "root").select("node", "component_id")
    return shingled.select("doc_id", "n", "node").join(of_node, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def run_set_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by 90% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")), size=3, threshold=0.9)
