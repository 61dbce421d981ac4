"""Token ids of a corpus as binary shard files with keyed access.

A shard file holds, in ascending document order, the raw ids of many
documents, followed by a minimal perfect hash index: a key's slot gives a
stored fingerprint (which rejects foreign keys) and the document's place in the
file, in constant time.

Shards are written and read by Spark's own file sources, so they work on any
store Spark reaches, and a lost executor's shards are written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import perfect_hash
from strata.llm.encoder import TOGETHER, exact_keys, shared_encoder, tokenizer_file
from strata.workspace import run_dir, table_path

# Ids after which a shard is closed (a longer document still stays whole).
SHARD_IDS = 4_000_000

_FINGERPRINT_SEED = 1 << 20
_SECTIONS = {
    "order": "<i8", "keys": "<i8", "keyed": "|u1", "starts": "<i8",
    "sizes": "<i8", "bits": "|u1", "fingerprints": "<u4", "places": "<u4", "ids": None,
}


class Shard:
    """One shard file's content.

    ``order`` (partition, number) sorts shards in document order.  Repeated
    keys are all stored; ``get`` returns the first.  Documents with a null key
    are stored first and reached only by ``documents``.
    """

    def __init__(self, content: bytes):
        width, at = content[0], 1 + 8 * len(_SECTIONS)
        lengths = np.frombuffer(content, "<i8", len(_SECTIONS), 1)
        for (name, kind), n in zip(_SECTIONS.items(), lengths.tolist()):
            part = np.frombuffer(content, kind or f"<u{width}", n, at)
            setattr(self, name, part)
            at += part.nbytes
        self._before = perfect_hash.ranks(self.bits)

    @staticmethod
    def pack(order: tuple[int, int], keys: list[int | None], documents: list[bytes], id_type: str) -> bytes:
        """Content of a shard of ``documents`` (ids as unsigned 32-bit)."""
        lengths = np.array([len(d) // 4 for d in documents], "<i8")
        keyed = np.array([k is not None for k in keys], bool)
        numbers = np.array([0 if k is None else k for k in keys], "<i8")
        known, first = np.unique(numbers[keyed], return_index=True)
        sizes, bits = perfect_hash.build(known)
        slot = perfect_hash.slots(known, sizes, bits, perfect_hash.ranks(bits))
        fingerprints, places = np.zeros(len(known), "<u4"), np.zeros(len(known), "<u4")
        fingerprints[slot] = perfect_hash.mix(known, _FINGERPRINT_SEED) & np.uint64(0xFFFFFFFF)
        places[slot] = np.flatnonzero(keyed)[first]
        sections = [
            np.array(order, "<i8"), numbers, keyed.astype("|u1"), np.concatenate([[0], np.cumsum(lengths)]).astype("<i8"),
            sizes, bits, fingerprints, places, np.frombuffer(b"".join(documents), "<u4").astype(id_type),
        ]
        head = bytes([np.dtype(id_type).itemsize]) + np.array([len(s) for s in sections], "<i8").tobytes()
        return head + b"".join(s.tobytes() for s in sections)

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key's document in the shard, -1 for unknown keys."""
        if not len(self.places):
            return np.full(len(keys), -1, np.int64)
        slot = perfect_hash.slots(keys, self.sizes, self.bits, self._before)
        same = self.fingerprints[slot] == (perfect_hash.mix(keys, _FINGERPRINT_SEED) & np.uint64(0xFFFFFFFF))
        return np.where((slot >= 0) & same, self.places[slot].astype(np.int64), -1)

    def get(self, key: int) -> np.ndarray | None:
        """Ids of the document with ``key``, or None."""
        place = int(self.places_of(np.array([key], "<i8"))[0])
        return None if place < 0 else self.ids[self.starts[place] : self.starts[place + 1]]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(key, ids before it in the shard, ids) of every document, each keyed
        document located through the index."""
        where = self.places_of(self.keys)
        repeated = np.concatenate([[False], (self.keys[1:] == self.keys[:-1]) & (self.keyed[:-1] == 1)])
        where = np.where((self.keyed == 1) & ~repeated, where, np.arange(len(self.keys)))
        for key, keyed, place in zip(self.keys.tolist(), self.keyed.tolist(), where.tolist()):
            start = int(self.starts[place])
            yield (key if keyed else None), start, self.ids[start : self.starts[place + 1]]


def write_shards(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
    shard_ids: int = SHARD_IDS,
) -> None:
    """Encode every whole text (null: empty), append ``end_id`` and write the
    ids as shard files under ``path`` in ascending ``key`` order (null keys
    first, repeated keys by text).  An empty table writes no shard."""
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer)
        partition, number = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        ids: list[bytes] = []
        held = 0
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.iloc[at : at + TOGETHER]
                for k, data in zip(exact_keys(part["k"]), encoder.encode(part["t"].tolist())):
                    keys.append(k)
                    ids.append(data + end)
                    held += len(data) // 4 + 1
                    if held >= shard_ids:
                        yield pd.DataFrame({"shard": [Shard.pack((partition, number), keys, ids, encoder.id_type)]})
                        keys, ids, held, number = [], [], 0, number + 1
        if keys:
            yield pd.DataFrame({"shard": [Shard.pack((partition, number), keys, ids, encoder.id_type)]})

    rows = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    ordered = rows.repartitionByRange("k").sortWithinPartitions("k", "t").withColumn("k", F.col("k").cast("string"))
    # The text writer stores a row's bytes as they are; one row makes one file.
    ordered.mapInPandas(shards, "shard binary").select(F.col("shard").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``part`` and ``number`` of its shard, ``doc_id``,
    ``local_start`` (ids before it in the shard), ``n_tokens`` and the ids'
    ``ids_crc32`` (over unsigned 32-bit little-endian)."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                if len(content) <= 1:  # an empty partition's file
                    continue
                shard = Shard(content)
                rows = [(k, s, len(i), zlib.crc32(i.astype("<u4").tobytes())) for k, s, i in shard.documents()]
                # As objects: a null key would turn the others into floats.
                out = pd.DataFrame(rows, columns=["doc_id", "local_start", "n_tokens", "ids_crc32"], dtype=object)
                yield out.assign(part=int(shard.order[0]), number=int(shard.order[1]))

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(
        listed, "doc_id long, local_start long, n_tokens long, ids_crc32 long, part long, number long"
    )


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document its ``start`` over all shards, length and checksum."""
    listing = f"{run_dir(spark, 'token_listing')}"
    read_shards(spark, path).write.parquet(listing)
    docs = spark.read.parquet(listing)
    # One row per shard file: small enough for one ordered running sum.
    totals = docs.groupBy("part", "number").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", "number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    return docs.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("base") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def run_token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and list them from the files."""
    path = run_dir(spark, "token_shards")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    write_shards(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return stored_documents(spark, path)
