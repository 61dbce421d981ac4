"""Secret scanning through nested encodings.

Every text is scanned as it stands.  Encoded stretches -- URL escapes, Unicode
escapes, base64 (also of UTF-16 text), and gzip or zlib data inside base64 or URL
escapes -- are unwrapped into
layers, which go on a worklist and are scanned and unwrapped in turn until
nothing new appears.  Compressed data is unpacked and scanned block by block.
Only unpacking makes a text longer, so data that unpacks to itself is the one
cycle there can be, and it is not taken up again.
Each layer knows which characters of the original text its characters come
from; findings are reported there.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import Span, digest, joined
from strata.workspace import table_path

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
# Base64 may be wrapped into lines, the last of any length.
_WRAP = r"[\x20\t\r]*+\n[\x20\t\r]*+"
_BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}+(?:{_WRAP}[A-Za-z0-9+/_-]{{16,}}+)*+(?:{_WRAP}[A-Za-z0-9+/_-]++)?+={{0,2}}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]++=*+")
_PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")
# The same in URL escapes, where bytes that are letters may stand as they are.
_ESCAPED_PACKED = re.compile(r"(?:%1[Ff]%8[Bb]%08|(?:x|%78)(?:%01|%5[Ee]|%9[Cc]|%[Dd][Aa]))(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~/+-])*+")
_ESCAPED_BYTE = re.compile(r"%[0-9A-Fa-f]{2}|.")
# ASCII text in UTF-16 has a zero byte beside every character.
_WIDE = re.compile(rb"(?:[\x09-\x7e]\0){6}|(?:\0[\x09-\x7e]){6}")
# Decoded data without any of these holds neither a secret nor a further layer.
_SIGNS = re.compile(
    rb"AKIA|[0-9a-f]{24}|(?i:password|passwd|secret|token|api_?key)|%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|[A-Za-z0-9+/_-]{16}|"
    + _PACKED.pattern
)

# What a secret or a base64 stretch could fill on either side of an escape: the
# rest of a value or name, and past a separator the other one.  It reads the same
# in both directions.
_REACH = re.compile(rf"""[A-Za-z0-9+/_.=:-]*+(?:{_WRAP}[A-Za-z0-9+/_.=:-]{{16,}}+)*+(?:{_WRAP}[A-Za-z0-9+/_-]++)?+["']?+\x20*+[:=]?+\x20*+["']?+[A-Za-z0-9+/_.=:-]*+""")
# The same before the end of a block, where escapes may stand in between.
_OPEN_END = re.compile(_REACH.pattern.replace("=:-]", r"=:%\\-]"))
# Unpacked characters scanned at a time.
BLOCK = 1 << 20


def scan(text: str) -> list[Span]:
    """Secrets in plain sight, leftmost and non-overlapping per kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


@dataclass
class Layer:
    """Decoded ``text``; character i stands for ``starts[i]:ends[i]`` of the
    original, and ``fresh[i]`` tells whether decoding made it.  Compressed data
    is kept packed, as one character."""

    text: str | bytes
    starts: list[int]
    ends: list[int]
    fresh: list[bool]


class Unpacked:
    """Blocks of what gzip or zlib data stands for, one member after another, up
    to where it breaks off.  ``whole`` is the length of the complete members."""

    def __init__(self, packed: Iterable[bytes]):
        self.packed, self.whole = packed, 0

    def __iter__(self) -> Iterator[bytes]:
        self.whole = read = 0
        unpacker = zlib.decompressobj(47)
        for data in self.packed:
            read += len(data)
            more = True
            while more:
                try:
                    plain = unpacker.decompress(data, BLOCK)
                except zlib.error:
                    return
                if plain:
                    yield plain
                if unpacker.eof:
                    data = unpacker.unused_data
                    self.whole = read - len(data)
                    unpacker = zlib.decompressobj(47)
                    more = bool(data)
                else:
                    data = unpacker.unconsumed_tail
                    more = bool(data) or len(plain) == BLOCK


def _slices(data: bytes) -> list[bytes]:
    """``data`` in short pieces, so that damage costs no more than one."""
    return [data[i : i + 64] for i in range(0, len(data), 64)]


def _kinds_packed(data: bytes, above: frozenset[bytes]) -> set[str]:
    """Kinds of secrets in compressed ``data``, which came from data with the
    digests ``above``."""
    blocks: Iterable[bytes] = _slices(data)
    while True:
        name = hashlib.sha256()
        for block in blocks:
            name.update(block)
        if name.digest() in above:
            return set()
        above |= {name.digest()}
        inner = Unpacked(blocks)
        first = next(iter(inner), None)
        if first is None:  # text that only begins like compressed data
            break
        blocks = inner
        if not _PACKED.match(first):
            break

    found: set[str] = set()
    parts: list[str] = []
    size, enough = 0, BLOCK

    def scanned() -> str:
        text = "".join(parts)
        found.update(kind for kind, *_ in scan(text))
        found.update(kind for kind, *_ in hidden(text, above))
        return text

    for block in blocks:
        parts.append(block.decode("latin-1"))
        size += len(block)
        if size >= enough:
            text = scanned()
            if len(found) == len(KINDS):
                return found
            # What may go on in the next block is scanned again with it.
            size = _OPEN_END.match(text[::-1]).end()
            parts, enough = [text[len(text) - size :]], max(BLOCK, 2 * size)
    scanned()
    return found


def _unescaped(text: str) -> Iterator[tuple[int, int, str]]:
    """Escaped stretches with what they stand for, if that is text."""
    for m in _ESCAPE.finditer(text):
        if m[0][0] == "%":
            data = unquote_to_bytes(m[0])
        else:
            data = bytes.fromhex(m[0].replace("\\u", "")).decode("utf-16-be", "replace").encode("utf-8", "replace")
        yield *m.span(), data.decode("utf-8", "replace")


def _decoded(lines: list[re.Match]) -> Iterator[tuple[bytearray, list[int], list[int]]]:
    """What ``lines`` of base64 stand for, read as one run, with positions.

    A path or a name may stand directly before the data, so each of the four
    places where a group of characters can start is tried."""
    body = "".join(line[0] for line in lines).rstrip("=").replace("-", "+").replace("_", "/")
    places: list[int] = []
    for shift in range(4):
        size = len(body) - shift
        size -= size % 4 == 1
        data = base64.b64decode(body[shift : shift + size] + "=" * (-size % 4)) if size > 1 else b""
        if _SIGNS.search(data) or _WIDE.search(data):
            places = places or [i for line in lines for i in range(*line.span())]
            groups = [shift + i // 3 * 4 for i in range(len(data))]  # three bytes stand in four characters
            yield bytearray(data), [places[i] for i in groups], [places[min(len(places), i + 4) - 1] + 1 for i in groups]


def _base64_layers(runs: list[list[re.Match]]) -> Iterator[tuple[str | bytes, list[int], list[int], list[bool]]]:
    """Compressed data and text in ``runs`` of base64.  Secrets and further
    encodings are ASCII, so bytes are taken as characters one by one."""
    decoded = [layer for run in runs for layer in _decoded(run)]
    packed = []
    for data, starts, ends in decoded:
        at = 0
        while m := _PACKED.search(data, at):
            at = m.start()
            inner = Unpacked(_slices(bytes(data[at:])))
            if any([len(block) for block in inner]):
                end = at + inner.whole if inner.whole else len(data)
                yield bytes(data[at:end]), [starts[at]], [ends[end - 1]], [True]
                if inner.whole:
                    packed.append((starts[at], ends[end - 1]))
            at += inner.whole or 1
    for data, starts, ends in decoded:
        for start, end in packed:  # compressed bytes only look like text by chance
            first, last = bisect_right(ends, start), bisect_left(starts, end)
            data[first:last] = bytes(max(0, last - first))
        if _WIDE.search(data):
            kept = [i for i, byte in enumerate(data) if byte]
            data, starts, ends = bytes(data[i] for i in kept), [starts[i] for i in kept], [ends[i] for i in kept]
        if _SIGNS.search(data):
            yield data.decode("latin-1"), starts, ends, [True] * len(data)


def _escaped_packed(text: str) -> Iterator[tuple[bytes, list[int], list[int], list[bool]]]:
    """Compressed data that stands in URL escapes."""
    for m in _ESCAPED_PACKED.finditer(text):
        data = unquote_to_bytes(m[0])
        inner = Unpacked(_slices(data))
        if any([len(block) for block in inner]):
            ends = [b.end() for b in _ESCAPED_BYTE.finditer(text, *m.span())]
            size = inner.whole or len(data)
            yield data[:size], [m.start()], [ends[size - 1]], [True]


def layers_of(text: str, made: list[bool] | None = None) -> Iterator[tuple[str | bytes, list[int], list[int], list[bool]]]:
    """Layers one decoding below ``text``, with positions in ``text``.

    ``made`` marks the characters that decoding made; base64 that touches none
    of them stood in the layer above already and was opened there."""
    block: list[tuple[int, int, str]] = []

    def opened() -> tuple[str, list[int], list[int], list[bool]]:
        chars: list[str] = []
        starts: list[int] = []
        ends: list[int] = []
        fresh: list[bool] = []
        at = len(text) - _REACH.match(backwards, len(text) - block[0][0]).end()
        stops = [*block, (reach, 0, "")]
        for start, end, plain in stops:
            chars.append(text[at:start])
            starts += range(at, start)
            ends += range(at + 1, start + 1)
            fresh += [False] * (start - at)
            chars.append(plain)
            starts += [start] * len(plain)
            ends += [end] * len(plain)
            fresh += [True] * len(plain)
            at = end
        return "".join(chars), starts, ends, fresh

    backwards, reach = "", 0
    for piece in _unescaped(text):
        backwards = backwards or text[::-1]
        if block and piece[0] > reach:
            yield opened()
            block = []
        block.append(piece)
        reach = _REACH.match(text, piece[1]).end()
    if block:
        yield opened()
        yield from _escaped_packed(text)

    for m in _BASE64.finditer(text):
        if made and not any(made[max(0, m.start() - 1) : m.end() + 1]):
            continue
        lines = [*_LINE.finditer(text, *m.span())]
        yield from _base64_layers([lines] if len(lines) == 1 else [*([line] for line in lines), lines])


def hidden(text: str, above: frozenset[bytes] = frozenset()) -> set[Span]:
    """Secrets that appear only after decoding, at their place in ``text``.
    ``above`` are digests of the compressed data that ``text`` came from."""
    found: set[Span] = set()
    work = [Layer(*layer) for layer in layers_of(text)]
    while work:
        layer = work.pop()
        if isinstance(layer.text, bytes):
            found.update((kind, layer.starts[0], layer.ends[0]) for kind in _kinds_packed(layer.text, above))
            continue
        for kind, start, end in scan(layer.text):
            if any(layer.fresh[start:end]):
                found.add((kind, layer.starts[start], max(layer.ends[start:end])))
        for inner, starts, ends, fresh in layers_of(layer.text, layer.fresh):
            work.append(
                Layer(
                    inner, [layer.starts[i] for i in starts], [layer.ends[i - 1] for i in ends],
                    [f or layer.fresh[i] for f, i in zip(fresh, starts)],
                )
            )
    return _separate(text, found)


def _separate(text: str, found: set[Span]) -> set[Span]:
    """``found`` without spans over several lines that smaller ones make up:
    lines that are each encoded on their own also read as one run."""
    kept = set()
    ordered = sorted(found)
    for span in ordered:
        kind, start, end = span
        at = start
        if "\n" in text[start:end]:
            for other, s, e in ordered[bisect_left(ordered, (kind, start, 0)) :]:
                if other != kind or s >= end or text[at:s].strip():
                    break
                if e <= end and (s, e) != (start, end):
                    at = max(at, e)
        if text[at:end].strip():
            kept.add(span)
    return kept


def redacted(text: str, spans: set[Span]) -> str:
    """``text`` with every stretch covered by spans replaced by ``[SECRET]``."""
    out, at = [], 0
    for start, end in sorted((s, e) for _, s, e in spans):
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: n_assign, n_access, n_hex and base_sha256 of
    the secrets in plain sight, and ``spans`` and ``clean`` (the text without
    them) for all.  A null text counts as empty and stays null in ``clean``.
    Rows are treated one by one, so repeated rows and other columns pass."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, clean string")
    def secrets(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            plain = scan(t or "")
            every = {*plain, *hidden(t or "")}
            counts = [sum(k == kind for k, *_ in plain) for kind in KINDS]
            rows.append((*counts, digest(joined(plain, KINDS)), joined(every, KINDS), redacted(t, every) if every else t))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "clean"])

    return docs.withColumn("secrets", secrets(F.col(text)))


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    found = scan_documents(docs)
    return found.select("doc_id", *[f"secrets.{c}" for c in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")])
