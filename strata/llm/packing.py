"""Packing tokenized documents into fixed-length training sequences.

Full windows of a long document are sequences of their own.  The remainders
are packed by their length histogram: combinations of up to three lengths that
fill a window are enumerated, their repeat counts are fitted to the histogram
by non-negative least squares and rounded down, and what is left over is packed
greedily, end to end, cutting a document only where a window ends.

The histogram has at most one entry per length below the window, whatever the
size of the corpus.  Everything else is arithmetic on a document's rank among
the remainders of its length, so no task ever holds a large group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.encoder import TOGETHER, exact_keys, shared_encoder, tokenizer_file
from strata.workspace import run_dir, table_path

WINDOW = 2048
# Lengths are grouped in steps of WINDOW / STEPS when combinations are listed;
# a piece wastes half a step on average.
STEPS = 256


def combinations(steps: int) -> list[tuple[int, ...]]:
    """One to three sizes in steps, in descending order, that fill a window."""
    found = [(steps,)] + [(a, steps - a) for a in range(-(-steps // 2), steps)]
    for a in range(-(-steps // 3), steps - 1):
        for b in range(-(-(steps - a) // 2), min(a, steps - a - 1) + 1):
            found.append((a, b, steps - a - b))
    return found


def fit_repeats(counts: np.ndarray, patterns: list[tuple[int, ...]], sweeps: int = 40) -> list[int]:
    """Repeat count per pattern: the non-negative least squares fit of the
    patterns to ``counts`` (by size in steps), by coordinate descent, rounded
    down and held to the pieces that exist."""
    uses = []
    for p in patterns:
        sizes, times = np.unique(p, return_counts=True)
        uses.append((sizes.tolist(), times.tolist(), float((times**2).sum())))
    left, repeats = counts.astype(float).tolist(), [0.0] * len(patterns)
    for _ in range(sweeps):
        moved = 0.0
        for i, (sizes, times, norm) in enumerate(uses):
            step = max(-repeats[i], sum(t * left[s] for s, t in zip(sizes, times)) / norm)
            if step:
                repeats[i] += step
                moved += abs(step)
                for s, t in zip(sizes, times):
                    left[s] -= t * step
        if moved < 1e-3 * max(1.0, float(counts.sum())):
            break
    whole, free = [0] * len(patterns), counts.astype(np.int64).tolist()
    for i in sorted(range(len(patterns)), key=lambda i: -repeats[i]):
        sizes, times, _ = uses[i]
        whole[i] = min(int(repeats[i] + 1e-6), *(free[s] // t for s, t in zip(sizes, times)))
        for s, t in zip(sizes, times):
            free[s] -= t * whole[i]
    return whole


@dataclass
class Plan:
    """Where the n-th remainder of each length goes.

    Remainders of one step size stand in a row, by length and rank.  ``slots``
    lists, per step size, the stretches of that row given to combinations:
    (first position, first sequence, slot number); positions from ``used`` on
    lie on a tape that is cut into windows.
    """

    first_position: np.ndarray
    used: np.ndarray
    slots: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    tape_start: np.ndarray
    first_on_tape: np.ndarray
    n_combined: int

    @classmethod
    def of(cls, histogram: np.ndarray, window: int = WINDOW, steps: int = STEPS) -> Plan:
        """``histogram[r]``: remainders of ``r`` ids, for r below ``window``."""
        lengths = np.arange(window)
        size = -(-lengths * steps // window)
        counts = np.bincount(size, weights=histogram, minlength=steps + 1).astype(np.int64)
        patterns = combinations(steps)
        repeats = fit_repeats(counts, patterns)
        used = np.zeros(steps + 1, np.int64)
        slots: list[list[tuple[int, int, int]]] = [[] for _ in range(steps + 1)]
        sequence = 0
        for pattern, n in zip(patterns, repeats):
            if n:
                for slot, s in enumerate(pattern):
                    slots[s].append((int(used[s]), sequence, slot))
                    used[s] += n
                sequence += n
        before = np.cumsum(histogram) - histogram
        first_position = before - before[np.searchsorted(size, size)]
        on_tape = np.clip(first_position + histogram - used[size], 0, histogram)
        tape = on_tape * lengths
        return cls(
            first_position, used, [tuple(np.array(s, np.int64).reshape(-1, 3).T) for s in slots],
            np.cumsum(tape) - tape, histogram - on_tape, sequence,
        )

    def place(self, length: np.ndarray, rank: np.ndarray, window: int = WINDOW, steps: int = STEPS) -> pd.DataFrame:
        """Per remainder: ``sequence`` and ``slot`` in a combination, or else
        its start on the ``tape`` (-1 where not on it)."""
        size = -(-length * steps // window)
        position = self.first_position[length] + rank
        taped = position >= self.used[size]
        sequence, slot = np.full(len(length), -1, np.int64), np.zeros(len(length), np.int64)
        for s in np.unique(size[~taped]).tolist():
            rows = np.flatnonzero((size == s) & ~taped)
            starts, first, number = self.slots[s]
            at = np.searchsorted(starts, position[rows], side="right") - 1
            sequence[rows], slot[rows] = first[at] + position[rows] - starts[at], number[at]
        tape = np.where(taped, self.tape_start[length] + (rank - self.first_on_tape[length]) * length, -1)
        return pd.DataFrame({"sequence": sequence, "slot": slot, "tape": tape})


def encode_documents(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, window: int = WINDOW, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text (null: empty) plus ``end_id`` and store, per
    document, its length, the checksums of its full windows and its remainder
    with its rank among equal remainders of the same partition (``part``)."""
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = shared_encoder(tokenizer), TaskContext.get().partitionId()
        seen, windows, number = np.zeros(window, np.int64), 0, 0
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                piece = batch.iloc[at : at + TOGETHER]
                rows = []
                for data in encoder.encode(piece["t"].tolist()):
                    data += end
                    n = len(data) // 4
                    full, rest = divmod(n, window)
                    tail = data[4 * full * window :]
                    sums = [zlib.crc32(data[4 * i * window : 4 * (i + 1) * window]) for i in range(full)]
                    ids = np.frombuffer(tail, "<u4").astype(encoder.id_type).tobytes()
                    rows.append((number, n, rest, int(seen[rest]), windows, sums, zlib.crc32(tail), ids))
                    seen[rest] += 1
                    windows += full
                    number += 1
                out = pd.DataFrame(
                    rows, columns=["number", "n", "rest", "rank", "windows", "sums", "rest_crc32", "rest_ids"]
                )
                yield out.assign(doc_id=pd.Series(exact_keys(piece["k"]), dtype=object), part=part)

    rows = docs.select(F.col(key).cast("string").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    schema = (
        "number long, n long, rest long, rank long, windows long, sums array<long>, rest_crc32 long, "
        "rest_ids binary, doc_id long, part long"
    )
    rows.mapInPandas(encoded, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack(encoded: DataFrame, id_type: str, window: int = WINDOW) -> DataFrame:
    """Pieces of all encoded documents with their place in the sequences.

    One row per piece: ``doc_id``, ``start`` and ``length`` in the document,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.  Every id is
    in one piece; pieces lie in a sequence without gaps.  Documents may share
    an id or have none.  An empty table gives no rows.
    """

    def earlier(by):
        return by.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    slim = encoded.drop("rest_ids")

    # Full windows: one row per input partition is enough to number them.
    per_part = encoded.groupBy("part").agg(F.sum(F.size("sums")).alias("full"))
    base = per_part.select("part", F.coalesce(F.sum("full").over(earlier(Window.partitionBy())), F.lit(0)).alias("base"))
    n_full = int(per_part.agg(F.sum("full")).first()[0] or 0)
    whole = (
        slim.filter(F.size("sums") > 0)
        .join(base, "part")
        .select("doc_id", "n", (F.col("base") + F.col("windows")).alias("first"), F.posexplode("sums").alias("i", "crc"))
        .select(
            "doc_id", (F.col("i") * window).cast("long").alias("start"), F.lit(window).cast("long").alias("length"),
            F.col("crc").alias("ids_crc32"), F.col("n").alias("doc_tokens"),
            (F.col("first") + F.col("i")).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        )
    )

    rests = slim.filter(F.col("rest") > 0)
    counts = rests.groupBy("rest", "part").agg(F.count(F.lit(1)).alias("c"))
    histogram = np.zeros(window, np.int64)
    for row in counts.groupBy("rest").agg(F.sum("c").alias("c")).collect():  # below ``window`` rows
        histogram[row["rest"]] = row["c"]
    plan = Plan.of(histogram, window)
    ahead = counts.select("rest", "part", F.coalesce(F.sum("c").over(earlier(Window.partitionBy("rest"))), F.lit(0)).alias("ahead"))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            where = plan.place(batch["rest"].to_numpy(), batch.pop("rank").to_numpy(), window)
            keys = pd.Series(exact_keys(batch.pop("doc_id")), dtype=object, name="doc_id")
            yield pd.concat([keys, batch.reset_index(drop=True), where], axis=1)

    columns = ["doc_id", "part", "number", "n", "rest", "rest_crc32"]
    ranked = rests.join(ahead, ["rest", "part"]).select(*columns, (F.col("ahead") + F.col("rank")).alias("rank"))
    ranked = ranked.withColumn("doc_id", F.col("doc_id").cast("string"))
    places = ranked.mapInPandas(
        placed,
        "doc_id long, part long, number long, n long, rest long, rest_crc32 long, sequence long, slot long, tape long",
    )
    stored = run_dir(encoded.sparkSession, "packing_places")
    places.write.parquet(stored)
    where = encoded.sparkSession.read.parquet(stored)

    start = (F.col("n") - F.col("rest")).alias("start")
    in_order = Window.partitionBy("sequence").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    combined = where.filter("sequence >= 0").select(
        "doc_id", start, F.col("rest").alias("length"), F.col("rest_crc32").alias("ids_crc32"),
        F.col("n").alias("doc_tokens"), (F.col("sequence") + n_full).alias("sequence_id"),
        F.coalesce(F.sum("rest").over(in_order), F.lit(0)).alias("offset"),
    )

    first_taped = n_full + plan.n_combined
    crosses = F.col("tape") % window + F.col("rest") > window
    taped = where.filter("tape >= 0")
    uncut = taped.filter(~crosses).select(
        "doc_id", start, F.col("rest").alias("length"), F.col("rest_crc32").alias("ids_crc32"),
        F.col("n").alias("doc_tokens"), (F.floor(F.col("tape") / window) + first_taped).alias("sequence_id"),
        (F.col("tape") % window).alias("offset"),
    )

    names = combined.columns

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.assign(doc_id=pd.Series(exact_keys(batch["doc_id"]), dtype=object)).itertuples(index=False):
                ids = np.frombuffer(r.rest_ids, id_type).astype("<u4")
                first = window - r.tape % window
                sequence = r.tape // window + first_taped
                begin = r.n - r.rest
                rows.append((r.doc_id, begin, first, zlib.crc32(ids[:first].tobytes()), r.n, sequence, r.tape % window))
                rows.append((r.doc_id, begin + first, r.rest - first, zlib.crc32(ids[first:].tobytes()), r.n, sequence + 1, 0))
            yield pd.DataFrame(rows, columns=names, dtype=object)

    halves = (
        taped.filter(crosses)
        .select("doc_id", "part", "number", "n", "rest", "tape")
        .join(encoded.select("part", "number", "rest_ids"), ["part", "number"])
        .select(F.col("doc_id").cast("string").alias("doc_id"), "n", "rest", "tape", "rest_ids")
        .mapInPandas(cut, combined.schema)
    )
    return whole.unionByName(combined).unionByName(uncut).unionByName(halves)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them; see ``pack``."""
    path = run_dir(docs.sparkSession, "packing_ids")
    encoded = encode_documents(docs, path, tokenizer, end_id, window)
    return pack(encoded, shared_encoder(tokenizer).id_type, window)


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into windows of 2048 ids."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
