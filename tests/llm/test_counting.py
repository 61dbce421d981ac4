"""Token counts, collocations and hard negatives against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import collocations, hard_negatives, token_counts
from strata.llm.encoder import tokenizer_file

# Made-up texts: long ones without a break, with special tokens and wide gaps.
LONG = [
    "word " * 9000, "a" * 40_000, " " * 40_000 + "x", "one, two\n\n" * 4000, "<|endoftext|>" * 3000,
    "it's  <|endoftext|>  é́ ² 3.14 \n" * 1500, "x" * 17_000 + " end " + "y" * 300 + "<|endof", "漢字" * 9000,
]
SHORT = ["", None, "plain text", "<|endoftext|>", "  a  b "]


@pytest.mark.parametrize("window,overlap", [(50, 40), (400, 64), (16_384, 256)])
def test_spliced_counts_equal_whole_texts(window, overlap):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(window)
    texts = LONG if window > 50 else [t[:2000] for t in LONG]
    for _ in range(10):
        texts = [*texts, "".join(rng.choices(["a", " ", "  ", "\n", "'s", "Word", "<|endoftext|>", "<|", "é", "12", "..", "\t"], k=700))]
    for text in texts:
        assert token_counts.count_tokens(tokenizer, text, window, overlap) == len(tokenizer.encode(text, add_special_tokens=False).ids), text[:40]


def test_document_counts(spark):
    rows = [(i, t, "extra") for i, t in enumerate([*LONG, *SHORT, "plain text"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    file = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    for row in token_counts.count_documents(docs, file).collect():
        text = rows[row["doc_id"]][1] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(text.encode()), n, n > 512)
    assert token_counts.count_documents(docs.limit(0), file).count() == 0


def brute_collocations(rows, least, longest, covered, top):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, longest + 1):
                counts.update((lang, *found[i : i + n]) for i in range(len(found) - n + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    by_lang = {}
    for (lang, *p), a in kept.items():
        cuts = [(2_000_000 * a // (counts[(lang, *p[:k])] + counts[(lang, *p[k:])]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        longer = [b for (other, *q), b in kept.items() if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if not any(100 * b >= covered * a for b in longer):
            row = (" ".join(p), a, counts[(lang, *p[:k])], counts[(lang, *p[k:])], words[lang], score)
            by_lang.setdefault(lang, []).append(row)
    return [
        (lang, i + 1, *row) for lang, found in by_lang.items()
        for i, row in enumerate(sorted(found, key=lambda r: (-r[5], -r[1], r[0].encode()))[:top])
    ]


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_collocations_equal_brute_force(spark, monkeypatch, shards):
    rng = random.Random(shards)
    common = ["New York City", "of the", "out of the box", "É à la carte", "a a a a a"]
    vocabulary = [f"w{i}" for i in range(12)]
    rows = []
    for i in range(300):
        parts = [rng.choice(common) if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(rng.randrange(25))]
        rows.append((rng.choice([" ", "  ", "\t", ", "]).join(parts), rng.choice(["en", "fr", None, "und"]), i))
    rows += [(None, "en", 0), ("", None, 1), ("..", "fr", 2), ("only here\x0bonly", "xx", 3), (" ".join(common) * 300, "en", 4)]
    docs = spark.createDataFrame(rows, "text string, lang string, n long")
    # A small table: many phrases share an address.
    monkeypatch.setattr(collocations.frequent_phrases, "__defaults__", (30, 4, shards, 256))
    found = collocations.collocations(docs, min_count=12, top=25).collect()
    assert sorted(map(tuple, found)) == sorted(brute_collocations([r[:2] for r in rows], 12, 4, 80, 25))


def test_frequent_phrases_stay_out_of_the_driver(spark, monkeypatch):
    texts = [(" ".join(f"w{i}" for i in range(start, start + 50)), "en") for start in range(0, 3000, 50)]
    docs = spark.createDataFrame(2 * texts, "text string, lang string")
    fetched = []
    for name in ("collect", "toPandas"):
        def counted(frame, fetch=getattr(type(docs), name)):
            rows = fetch(frame)
            fetched.append(len(rows))
            return rows

        monkeypatch.setattr(type(docs), name, counted)
    phrases = collocations.frequent_phrases(docs, min_count=2, size=1 << 16)
    monkeypatch.undo()
    assert phrases.filter("words > 0").count() == 60 * (50 + 49 + 48 + 47)
    assert fetched and max(fetched) <= 2  # bitmaps of 32,768 addresses


def test_blocks_are_cut_between_pieces():
    texts = [b"A b. c\nd", None, b"", b"e f g h i j k l m", b"n, o" * 20]
    blocks = list(collocations._blocks(texts, 10))
    pieces = [p for b in blocks for p in b.split(b"\xff") if p]
    assert len(blocks) > 5 and pieces == [b"a b", b" c", b"d", b"e f g h i j k l m", *([b"n"] + [b" on"] * 19 + [b" o"])]


def test_collocations_of_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def brute_negatives(rows, anchors, positives, negatives):
    result = []
    for a, label, v in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            fit = [(n, i) for n, i, other in scored if other != label and 50 * -s <= 100 * -n <= 95 * -s][:negatives]
            result += [(a, p, rank + 1, i, -s, -n) for rank, (n, i) in enumerate(fit)]
    return sorted(result)


@pytest.mark.parametrize("scale", [6, 2**28])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    rng = np.random.default_rng(scale)
    centres = rng.normal(size=(5, 6))
    rows = [(i, int(rng.integers(3)), (scale * (centres[i % 5] + 0.4 * rng.normal(size=6))).astype(int).tolist()) for i in range(600)]
    rows += [(1000 + i, 1, rows[0][2]) for i in range(200)] + [(2000, 0, [0] * 6), (2001, 7, rows[3][2])]
    for name, value in {"BLOCK_VECTORS": 70, "BLOCK_REQUESTS": 9, "STRIDE": 16}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    monkeypatch.setattr(hard_negatives.Cells.__init__, "__defaults__", (60,))
    table = spark.createDataFrame(rows, "vec_id long, label int, v array<long>")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == brute_negatives(rows, {r[0] for r in rows if r[0] % 20 == 0}, 5, 3)


def test_integer_vectors_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 1, [0.5, -0.001]), (2, None, [1.0]), (3, 1, None), (4, 1, [1.0, None]), (5, 1, [nan]), (6, 1, [inf]), (None, 1, [1.0]), (7, 2, [1.0]), (1, 1, [0.5, -0.001])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = hard_negatives.integer_vectors(table)
    assert sorted(map(tuple, found.collect())) == [(1, 1, [128, -1]), (7, 2, [256, 0])]
    assert hard_negatives.hard_negatives(hard_negatives.integer_vectors(table.limit(0)), F.lit(True)).count() == 0
