"""Phrase collocations by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a cycle.  Words are counted
from the first scan; a longer phrase joins the count as soon as both phrases it
consists of (all but its last word, all but its first) have reached the
threshold, and is counted until the cycle has come back to where it joined.  So
phrases of all lengths are counted side by side, each over the whole corpus.

Scans know which phrases have reached the threshold from a table of fixed size,
addressed by a hash.  Phrases that share an address may be counted needlessly
or early, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.workspace import run_dir, table_path

SHARDS = 2
# Addresses of the table of phrases that reached the threshold, a byte each.
ADDRESSES = 1 << 24
# Shares in which a language's phrases are ranked first.
SHARES = 64
# Bytes of text counted at once.
BLOCK_BYTES = 8_000_000

_NEVER = 255
_BITMAP_BITS = 1 << 15  # of one of Spark's bitmaps
_BREAK = b"\xff"  # marks the end of a piece; no byte of UTF-8 text
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _BREAK
)
_COUNTS = "lang string, words int, start int, phrase string, n long"


class _Numbers(dict):
    """Words numbered in order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _hashes(words: list) -> np.ndarray:
    return pd.util.hash_array(np.array(words, object), categorize=False)


def _addresses(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes * _BASE >> np.uint64(32)).astype(np.int64) % size


def _blocks(texts: list[bytes | None], block_bytes: int = BLOCK_BYTES) -> Iterator[bytes]:
    """The texts, lower-cased and with breaks between pieces, in blocks cut at
    a break (a longer piece stays whole)."""
    held, size = [], 0
    for text in texts:
        if not text:
            continue
        text, start = text.translate(_TABLE), 0
        while start < len(text):
            end = text.find(_BREAK, start + block_bytes)
            end = len(text) if end < 0 else end
            held.append(text[start:end])
            size += end - start
            start = end
            if size >= block_bytes:
                yield _BREAK.join(held)
                held, size = [], 0
    if held:
        yield _BREAK.join(held)


def count_block(block: bytes, lang: str, reached: np.ndarray, step: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of ``block`` that are due in scan ``step``.

    ``reached`` holds, by address, the scan from which on a phrase counts as
    frequent.  The phrase of no words stands for the number of words.
    """
    numbers = _Numbers({_BREAK: 0})
    found = block.replace(_BREAK, b" \xff ").split()
    ids = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
    del found
    words = pa.array(list(numbers), pa.binary())
    hashes = _hashes(list(numbers))

    def due(start: np.ndarray) -> np.ndarray:
        return np.flatnonzero((start <= step) & (start > step - shards))

    def batch(length: int, phrases: pa.Array, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        n = len(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang], pa.string()).take(pa.array(np.zeros(n, np.int64))), pa.array(np.full(n, length, np.int32)),
             pa.array(starts.astype(np.int32)), phrases.cast(pa.string()), pa.array(counts.astype(np.int64))],
            names=["lang", "words", "start", "phrase", "n"],
        )

    if step < shards:
        counts = np.bincount(ids, minlength=len(words))
        yield batch(0, pa.array([b""], pa.binary()), np.zeros(1), counts[1:].sum(keepdims=True))
        yield batch(1, words[1:], np.zeros(len(words) - 1), counts[1:])

    # ``since``: the scan in which the phrase of ``length`` words at each place
    # became frequent; ``code``: its hash.
    seed = _hashes([lang])
    code = seed * _BASE + hashes
    since = reached[_addresses(code, len(reached))]
    since[0] = _NEVER
    since, code = since[ids], code[ids]
    for length in range(2, longest + 1):
        start = np.maximum(since[:-1], since[1:])
        places = due(start)
        if len(places):
            key = ids[places]
            for k in range(1, length):
                if k > 1:
                    key = pd.factorize(key)[0]
                key = key << 32 | ids[places + k]
            group, unique = pd.factorize(key)
            first = np.empty(len(unique), np.int64)
            first[group[::-1]] = places[::-1]
            parts = [words.take(pa.array(ids[first + k])) for k in range(length)]
            phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))
            yield batch(length, phrases, start[first], np.bincount(group, minlength=len(unique)))
        if length < longest:
            possible = np.flatnonzero(start != _NEVER)
            code = code[:-1] * _BASE + hashes[ids[length - 1 :]]
            since = np.full(len(start), _NEVER, np.uint8)
            since[possible] = np.maximum(reached[_addresses(code[possible], len(reached))], start[possible])


def _marked(addresses: DataFrame) -> DataFrame:
    """Bitmaps of the ``address``es that occur, each with its ``first`` address:
    however many phrases there are, they take a bit an address."""
    place = F.col("address") + 1  # bitmaps number their bits from 1
    bitmaps = addresses.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    return bitmaps.select(((F.col("bucket") - 1) * _BITMAP_BITS).alias("first"), "bits")


def frequent_phrases(
    docs: DataFrame, min_count: int = 30, longest: int = 4, shards: int = SHARDS, size: int = ADDRESSES
) -> DataFrame:
    """``lang``, ``words`` (their number), ``phrase`` and ``n`` of every phrase
    of up to ``longest`` words that occurs ``min_count`` times in a language of
    ``docs`` (``text``, ``lang``); ``words`` 0 gives all words of a language.

    A null language counts as ``und``, null texts as empty; repeated rows count
    each time; other columns are ignored.  ``size`` is that of the table of
    frequent phrases: a small one for very many phrases costs time only.
    """
    spark = docs.sparkSession
    root = run_dir(spark, "phrase_counts")
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))
    reached = np.full(size, _NEVER, np.uint8)
    counted, running, step, last = [], None, 0, 0

    def addresses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            code = _hashes(batch["lang"].tolist())
            parts = batch["phrase"].str.split(" ")
            for k in range(longest - 1):
                more = (parts.str.len() > k).to_numpy()
                code[more] = code[more] * _BASE + _hashes(parts[more].str[k].tolist())
            yield pd.DataFrame({"address": _addresses(code, size)})

    while step < last + shards:
        known = spark.sparkContext.broadcast(reached)  # ``size`` bytes

        def count(batches: Iterator[pa.RecordBatch], step: int = step, known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                langs, texts = batch.column(0), batch.column(1).cast(pa.binary())
                for lang in langs.unique().to_pylist():
                    for block in _blocks(texts.filter(pc.equal(langs, lang)).to_pylist()):
                        yield from count_block(block, lang, known.value, step, shards, longest)

        new = rows.filter(F.coalesce(shard, F.lit(0)) == step % shards).mapInArrow(count, _COUNTS)
        if running is not None:
            new = new.unionByName(running)
        done = F.col("start") == step - shards + 1
        path = f"{root}/step{step}"
        new.groupBy("lang", "words", "start", "phrase").agg(F.sum("n").alias("n")).filter(
            ~done | (F.col("n") >= min_count)
        ).write.parquet(path)
        known.destroy()
        table = spark.read.schema(_COUNTS).parquet(path)
        counted.append(table.filter(done))
        running = table.filter(~done)
        frequent = table.filter((F.col("n") >= min_count) & F.col("words").between(1, longest - 1))
        found = frequent.select("lang", "phrase").mapInPandas(addresses, "address long")
        step += 1
        for first, bits in _marked(found).collect():  # a bit an address
            marked = first + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
            fresh = marked[reached[marked] == _NEVER]
            if len(fresh):
                reached[fresh] = last = step
    result = counted[0]
    for table in counted[1:]:
        result = result.unionByName(table)
    return result.select("lang", "words", "phrase", "n")


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together more
    often than their parts' counts suggest.

    A phrase with count ``a`` is cut where 2,000,000 * ``a`` / (``l`` + ``r``),
    rounded down, is least (``l`` and ``r``: counts of the parts; ties: the
    shorter first part).  Phrases are left out when a longer one that holds them
    has at least ``covered`` percent of their count.  ``n`` is the number of
    words of the language.  See ``frequent_phrases`` for odd rows; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "phrases")
    frequent_phrases(docs, min_count, longest).write.parquet(path)
    counts = spark.read.parquet(path)
    phrases = counts.filter("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(first, length):
        return F.array_join(F.slice("w", first, length), " ")

    known = counts.filter(f"words between 1 and {longest - 1}")
    cuts = phrases.select("lang", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("head"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    rests = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    exact = F.expr("(cast(a as decimal(20,0)) * 2000000BD) div (cast(l as decimal(20,0)) + r)")
    scored = (
        cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
    )

    inner = F.explode(
        F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice("w", at, size), " ")
        )))
    )
    longer = phrases.filter("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covers = F.expr(f"cast(longer as decimal(20,0)) * 100 >= cast(a as decimal(20,0)) * {int(covered)}")
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(~F.coalesce(covers, F.lit(False)))

    words = counts.filter("words = 0").select("lang", "n")
    by_rank = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    # A language may have very many phrases: the best of each share come first.
    share = kept.withColumn("_share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    order = Window.partitionBy("lang", "_share").orderBy(*by_rank)
    share = share.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    order = Window.partitionBy("lang").orderBy(*by_rank)
    best = share.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )


def run_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of up to four words in all documents, by language."""
    return collocations(spark.read.parquet(table_path(sf_dir, "documents")))
