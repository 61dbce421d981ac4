"""Secrets, personal data, URLs and benchmark leaks on rows made up for the test."""

import base64
import gzip
import random
import textwrap
import urllib.parse
import zlib

import pytest
from pyspark.sql import functions as F

from strata.llm import personal_data, secret_scan, url_filter
from strata.llm.decontaminate import leaked_items, text_key, tile, tiles, windows, without_leaks, words_of

KEY = "AKIA" + "MADEUPKEY0123456"  # invented, opens nothing


def wrapped(text):
    return base64.b64encode(text.encode()).decode()


@pytest.mark.parametrize("hide", [
    wrapped, lambda t: wrapped(wrapped(t)), lambda t: base64.b64encode(gzip.compress(t.encode())).decode(),
    lambda t: urllib.parse.quote(wrapped(t) + "=="), lambda t: "".join(f"\\u{ord(c):04x}" for c in t),
    lambda t: urllib.parse.quote(gzip.compress(t.encode())), lambda t: urllib.parse.quote(zlib.compress(t.encode())),
    lambda t: base64.b64encode(t.encode("utf-16")).decode(), lambda t: base64.b64encode(t.encode("utf-16-be")).decode(),
])
def test_secret_is_found_through_encodings(hide):
    hidden = hide(f"the key {KEY} here")
    text = f"before {hidden} after"
    assert secret_scan.scan(text) == []
    spans = secret_scan.hidden(text)
    assert spans and all(kind == "access" and 7 <= start < end <= 7 + len(hidden) for kind, start, end in spans)


def test_equal_hidden_secrets_are_each_found():
    line = wrapped(f"the key {KEY} here")
    spans = secret_scan.hidden(f"{line}, {line}, {line}")
    assert sorted(start // (len(line) + 2) for _, start, _ in spans) == [0, 1, 2]


@pytest.mark.parametrize("text", [
    "token%3D" + "v" * 200, "token=" + "v" * 100 + "%2B" + "w" * 100, 'token%22 : "' + "v" * 200, "token" + " " * 90 + "%3D" + " " * 90 + "v" * 9,
])
def test_escapes_inside_long_secrets_hide_no_part(text):  # made-up values
    spans = {*secret_scan.scan(f"a, {text}, b"), *secret_scan.hidden(f"a, {text}, b")}
    assert secret_scan.redacted(f"a, {text}, b", spans) == "a, [SECRET], b"


@pytest.mark.parametrize("before", ["", "/files/", "key_", "a-", "ab/"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
def test_wrapped_base64_is_read_as_one_run(before, pack):
    data = pack(f"{'some words ' * 3}the key {KEY} here {random.Random(1).randbytes(90).hex(' ')}".encode())
    lines = textwrap.wrap(base64.b64encode(data).decode(), 64)
    text = f"see {before}" + "\r\n".join(lines) + "\nend"
    assert KEY not in text and [kind for kind, *_ in secret_scan.hidden(text)] == ["access"]


@pytest.mark.parametrize("parts", [
    ["plain words, " * 3_000_000, KEY], ["z" * (secret_scan.BLOCK - 9) + " " + KEY], ["first", "second " + KEY], ["x" * 1_500_000 + "%41" + KEY[1:]],
    [gzip.compress(b"word " * 1_000_000 + wrapped(KEY).encode()).decode("latin-1")],
])
def test_compressed_data_is_scanned_to_its_end(parts):
    text = "see " + base64.b64encode(b"".join(gzip.compress(p.encode("latin-1")) for p in parts)).decode()
    assert secret_scan.hidden(text) == {("access", 4, len(text))}


def test_encoded_lines_keep_their_own_places():
    line = wrapped("token=madeup")
    assert secret_scan.hidden(f"{line}\n{line}\n{line}") == {("assign", i * 17, i * 17 + 16) for i in range(3)}


def test_plain_secrets_and_clean_text(spark):
    texts = [f'é Token = "{"a1" * 15}" x', "password: abc", None, "", KEY, "plain words " * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = secret_scan.scan_documents(docs).orderBy("doc_id").collect()
    assert [r["secrets"]["spans"] for r in rows] == ["assign:2:41,hex:11:41", "", "", "", "access:0:20", ""]
    assert rows[0]["secrets"]["clean"] == 'é [SECRET]" x' and rows[2]["secrets"]["clean"] is None


def test_personal_data_positions_and_terms(spark):
    texts = [f"{w} Zebulon writes from zeb@made.example {w} today" for w in ("alpha", "bravo", "carol", "delta")]
    texts += ["zebra and alpha", None, "", "10.0.0.1 256.1.1.1, 4111 1111 1111 1111 +1 (212) 555-0199."] + ["other words"] * 60
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in personal_data.sanitise(docs).withColumn("listed", personal_data.joined(F.col("spans"))).collect()}
    assert found[7]["listed"] == "ip:0:8,card:20:39,phone:40:57"
    assert found[5]["listed"] == found[6]["listed"] == found[4]["listed"] == "" and found[5]["clean"] is None
    assert "term:6:13,term:14:20" in found[0]["listed"] and "Zebulon" not in found[0]["clean"] and "[EMAIL]" in found[0]["clean"]


def test_words_far_from_an_entity_named_once_disclose_it(spark):
    texts = ["Kim Quux " + "lorem ipsum " * 40 + "kq@made.example"] + ["Kim and lorem ipsum"] * 200  # made-up person
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = personal_data.sanitise(docs).filter("doc_id = 0").first()["clean"]
    assert clean == "Kim [WORD] " + "lorem ipsum " * 40 + "[EMAIL]"


def test_url_rules_and_patterns(spark):
    urls = {
        "http://WWW.Example.com/en/1": ("allow", "www.example.com/en/"), "http://m.example.com/en/": ("block", "example.com/en/"),
        "https://a.net/es/x?y": ("block", "net/es/"), "http://casino-x.example.org/": ("block", None), "no scheme": ("allow", None),
        "http://casinox.example.org/": ("allow", None), "http://com": ("allow", None), None: ("allow", None),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    assert {r["url"]: (r["verdict"], r["rule"]) for r in url_filter.judge(pages).collect()} == urls


def test_rules_from_a_text_file_with_exceptions(spark, tmp_path):
    (tmp_path / "rules.txt").write_text("! made-up rules\n^Ads^\n\n^ads^\n@@^ads^about^\nwidget*.js\n" + "".join(f"^made{i}^up^\n" for i in range(3000)))
    patterns = url_filter.read_patterns(spark.read.text(str(tmp_path / "rules.txt")))
    assert len(patterns) == 3003
    urls = {
        "http://x.org/ads/1": "block", "http://x.org/ads/about/": "allow", "http://x.org/mywidget-2.js": "block",
        "http://x.org/made2999/up": "block", "http://x.org/made3000/up": "allow", "": "allow",
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["url"]: r["verdict"] for r in url_filter.judge(pages, rules=(), patterns=patterns).collect()} == urls
    assert url_filter.judge(pages.limit(0), patterns=patterns).collect() == []


def test_rule_index_equals_trying_every_rule():
    index = url_filter.index_rules(url_filter.BLOCK_PATTERNS, {"ads": 9, "popup": 5, "ad": 1})
    for url in ("http://ads.x.org/", "http://x.org/popup/big-ad/1", "http://x.org/ad/popup", "http://loads.x.org/"):
        assert url_filter.matches(url, index) == any(url_filter.compiled(p).search(url) for p in url_filter.BLOCK_PATTERNS)


def test_leaks_are_found_reordered_and_clean_texts_left(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    words = item.split()
    texts = [f"Before, {item.upper()}! after", " ".join(["x", *words[6:], "y", *words[:6]]), " ".join(words[:5]), None, ""]
    texts += [texts[0]]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (4, item)], "item_id long, text string")
    leaks = leaked_items(docs, benchmark)
    found = docs.select("doc_id", text_key().alias("leaked_key")).join(leaks, "leaked_key").orderBy("doc_id", "item_id").collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], len(r["tiles"])) for r in found] == [
        (doc, item, 1.0, n) for doc, n in ((0, 1), (1, 2), (5, 1)) for item in (1, 4)
    ]
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]
    assert without_leaks(docs, benchmark.limit(0)).count() == 6 and leaked_items(docs.limit(0), benchmark).count() == 0


def tiled_by_trying_all(doc, item, size):
    """Greedy tiling that compares every pair of places."""
    used, tiles = (set(), set()), []
    while True:
        best = (size - 1, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n] and d + n not in used[0] and i + n not in used[1]:
                    n += 1
                if n > best[0]:
                    best = (n, d, i)
        n, d, i = best
        if n < size:
            return tiles
        tiles.append((d, i, n))
        used[0].update(range(d, d + n))
        used[1].update(range(i, i + n))


def test_tiles_equal_trying_all_places():
    dice = random.Random(5)
    for _ in range(300):
        doc, item = (dice.choices("abcd"[: dice.randint(1, 4)], k=dice.randint(0, 24)) for _ in range(2))
        assert tile(doc, item, 2) == tiled_by_trying_all(doc, item, 2)


def test_leaks_equal_tiling_every_pair(spark):
    dice = random.Random(6)
    items = [" ".join(dice.choices("abcdefgh", k=dice.randint(4, 30))) for _ in range(12)]
    texts = [" ".join(dice.sample([*items, *(" ".join(dice.choices("abcdefgh", k=9)) for _ in range(20))], 4)) for _ in range(40)]
    docs, benchmark = (spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string") for key, rows in (("doc_id", texts), ("item_id", items)))
    found = docs.select("doc_id", text_key().alias("leaked_key")).join(leaked_items(docs, benchmark), "leaked_key").collect()
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            share = sum(n for *_, n in tiled_by_trying_all(text.split(), item.split(), 5)) / len(item.split())
            if share >= 0.5:
                expected[d, i] = share
    assert {(r["doc_id"], r["item_id"]): r["coverage"] for r in found} == expected and expected


def test_texts_that_repeat_a_word_are_tiled_in_one_piece():
    assert tile(["so"] * 200_000, ["so"] * 150_000) == [(0, 0, 150_000)]
    assert words_of(None) == [] and tile([], ["a"]) == []


def test_windows_and_tiles_are_worked_out_once(spark, capsys):
    texts = spark.createDataFrame([("one two three four five six", "two three four five six")], "text string, item string")
    tiled = texts.select(tiles("text", "item").alias("tiles")).filter(F.size("tiles") > 0)
    hashed = texts.select(windows("text").alias("windows")).select(F.size("windows").alias("n"), F.explode("windows"))
    for used_twice, rows in ((tiled, 1), (hashed, 2)):
        used_twice.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1
        assert used_twice.count() == rows
