"""Tokenization, token shards and packing against encoding each text directly."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import encoder as encoders
from strata.llm import packing, perfect_hash, token_store
from strata.llm.encoder import ChunkEncoder, tokenizer_file
from strata.workspace import run_dir

# Made-up texts, among them odd white space, escapes and special tokens.
TEXTS = [
    "A plain line.", "", None, "  two  spaces \n\n and\ttabs ", "<|endoftext|> inside<|endoftext|>", "é́ ²x, 3.14 it's",
    "long " * 3000, "A plain line.", "x\x1cy z", "Ends. \nStarts,\nÉté.\n\nIt'LL b.c., ½ ªº", " lead", "trail ", "\nab.,\n",
]
SCHEMA = "doc_id long, text string, lang string, rank long"


def documents(spark, texts=TEXTS):
    rows = [(7 * i - 3 if i != 1 else 2**60 + 1, t, None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "without an id", "en", 1), (4, "a repeated id", "en", 1)], SCHEMA)


def ids_of(tokenizer, text, end):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_encode_like_whole_texts(name):
    path = tokenizer_file(name)
    encoder, tokenizer = ChunkEncoder(path, memo_chunks=5), Tokenizer.from_file(path)
    texts = [t or "" for t in TEXTS]
    for text, data in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(data, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_perfect_hash_uses_every_slot_once():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    sizes, bits = perfect_hash.build(keys)
    slots = perfect_hash.slots(keys, sizes, bits, perfect_hash.ranks(bits))
    assert sorted(slots.tolist()) == list(range(len(keys)))


def test_token_shards_round_trip(spark):
    path, docs = run_dir(spark, "shards"), documents(spark)
    file = tokenizer_file("word_bpe_49k.json")
    token_store.write_shards(docs, path, file, end_id=2, shard_ids=50)
    rows = docs.orderBy(F.asc_nulls_first("doc_id"), F.coalesce("text", F.lit(""))).collect()
    tokenizer, start, expected = Tokenizer.from_file(file), 0, []
    for row in rows:
        ids = ids_of(tokenizer, row["text"], 2)
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_store.stored_documents(spark, path).orderBy("start").collect()
    assert [tuple(r) for r in found] == expected


def test_shard_lookup_by_key():
    documents_ = [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 5)]
    shard = token_store.Shard(token_store.Shard.pack((0, 0), [None, 10, 20], documents_, "<u2"))
    assert shard.get(20).tolist() == [0, 1, 2, 3, 4] and shard.get(10).tolist() == []
    assert all(shard.get(k) is None for k in range(100, 200))


def test_pieces_cover_every_id_once_without_gaps(spark):
    docs = documents(spark, [*TEXTS, *(f"word {i} " * (i % 90) for i in range(400))]).filter("doc_id is not null and text != 'a repeated id' or text is null")
    file = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, file, end_id=1, window=256).toPandas()
    tokenizer = Tokenizer.from_file(file)
    ids = {r["doc_id"]: ids_of(tokenizer, r["text"], 1) for r in docs.collect()}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum() == own["doc_tokens"].iloc[0] == len(ids.pop(doc_id))
    assert not ids
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 256
    assert pieces["length"].sum() / (256 * pieces["sequence_id"].nunique()) > 0.97


def test_empty_tables(spark):
    empty, path = spark.createDataFrame([], SCHEMA), run_dir(spark, "no_shards")
    file = tokenizer_file("byte_bpe_50k.json")
    assert packing.pack_documents(empty, file, end_id=1).count() == 0
    token_store.write_shards(empty, path, file, end_id=2)
    assert token_store.stored_documents(spark, path).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_chunk_of_many_texts_is_encoded_once(name, monkeypatch):
    encoder, tokenizer = ChunkEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    texts = [f"Text {i} of àny wörds, no{i % 7}*** more.\nThen x" + "abcdefg"[i % 7] * 5 for i in range(300)]
    sent = []

    class Counted:
        def __init__(self, library):
            self.library = library

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return self.library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "tokenizer", Counted(encoder.tokenizer))
    monkeypatch.setattr(encoder, "_model", Counted(encoder._model))
    found = [np.frombuffer(d, "<u4").tolist() for d in encoder.encode(texts)]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(sent) < 20 and sum("***" in t for t in sent) == 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_are_remembered_for_later_texts(name, monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED", 40)
    encoder, tokenizer = ChunkEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    sent, encoded = [], encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda chunks, first: sent.append(chunks.to_pylist()) or encoded(chunks, first))
    for i in range(12):  # made-up words, more in all than are remembered
        texts = [f"Some word{'abcdefghijkl'[i]}{c} stay, others*** {'y' * 200} go" for c in "mnopq"]
        found = [np.frombuffer(d, "<u4").tolist() for d in encoder.encode(texts)]
        assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(encoder._known) <= 40
    # Later texts send their own new words and the long one, which is not kept.
    assert all(len(chunks) == 6 for chunks in sent[1:])
