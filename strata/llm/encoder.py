"""Fast exact tokenization with the ``tokenizers`` library inside Spark tasks.

The tokenizers in use never join text across a space that is followed by a
non-space character, so a text's ids are the ids of its chunks between such
spaces, one after the other.  Most chunks repeat, so many texts are taken
together and the library gets each of their chunks once.  Short chunks are
remembered with their ids for the texts that follow.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPLIT = re.compile(r" (?=\S)").split
_WIDE_GAP = re.compile(r" \s").search
# Words made of plain letters, with full stops, commas and single line breaks
# between them.  No token of the tokenizers in use reaches from letters into
# marks or line breaks, so their models need no regular expression to split them.
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = rf"\A[{_LETTER}]+(?:(?:[.,]+\n?|\n)[{_LETTER}]+)*[.,]*\z"
_MARKS = re.compile(r"[.,]+")

# Texts worth encoding together: the more, the fewer distinct chunks each adds.
TOGETHER = 2_000
# Chunks sent to the library as one string, with a separator between them, and
# strings sent at a time: its results take far more memory than the ids.
_JOINED = 64
_STRINGS = 64
# Chunks remembered, and the bytes up to which a chunk is short.
REMEMBERED = 500_000
_SHORT = 64


def exact_keys(keys) -> list[int | None]:
    """64-bit keys sent to Python as text: a null among numbers would turn them
    into floats."""
    return [None if k is None else int(k) for k in keys]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _id_bytes(ids: list[list[int]]) -> pa.Array:
    """Lists of ids as little-endian unsigned 32-bit."""
    offsets = np.append(0, 4 * np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))).astype("<i8")
    data = np.fromiter(chain.from_iterable(ids), "<u4", offsets[-1] // 4)
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _joined_values(values: pa.Array, borders: np.ndarray) -> pa.Array:
    """The binary ``values`` between every two ``borders`` as one value.  Their
    bytes already follow one another."""
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, "<i8", len(values) + 1, 8 * values.offset)[borders.astype(np.int64)]
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(at), data])


class ChunkEncoder:
    """Texts to little-endian unsigned 32-bit ids, equal to encoding each whole
    text with ``add_special_tokens=False``.

    ``memo_chunks`` bounds the chunks of the texts taken together, and with them
    the memory (about 0.1 kB a chunk, as for remembered ones); a text of more is taken alone.  Text with
    few spaces counts as a chunk every 8 characters.
    """

    def __init__(self, path: str, separator: str = "<|endoftext|>", memo_chunks: int = 2_000_000):
        # Spark's tasks use every core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._separator = (separator, self.tokenizer.token_to_id(separator))
        self._limit = memo_chunks
        # The model alone encodes plain chunks, given as the tokenizer would hand
        # them over.  Where many go as one string, a zero byte, which joins with
        # nothing, stands between them.
        normalize = getattr(self.tokenizer.normalizer, "normalize_str", str)
        seen_as = self.tokenizer.pre_tokenizer.pre_tokenize_str

        def seen(text: str) -> str:
            return "".join(piece for piece, _ in seen_as(normalize(text)))

        self._model, self._tokenize = Tokenizer(self.tokenizer.model), self.tokenizer.model.tokenize
        # Words and marks stand alone, white space is dropped.
        self._apart = bool(self.tokenizer.model.end_of_word_suffix)
        letters = [c for c in map(chr, range(256)) if re.match(f"[{_LETTER}]", c)]
        self._as_seen = str.maketrans({c: seen(c) for c in letters})
        self._line_break = seen("\n")
        self._space = seen(" a")[:-1]
        zero = seen("\0")
        self._zero_id = self._model.encode(zero, add_special_tokens=False).ids[0]
        self._between = zero + self._space
        # Remembered chunks, the ids of each, and whether it was met again.
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self._met = np.zeros(0, bool)

    @property
    def id_type(self) -> str:
        """Smallest unsigned numpy type that holds every id."""
        return "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def encode(self, texts: list[str]) -> list[bytes]:
        encoded: list[bytes] = []
        start = held = 0
        for end, text in enumerate(texts):
            n = max(text.count(" ") + 1, len(text) // 8)
            if end > start and held + n > self._limit:
                encoded += self._encode_together(texts[start:end])
                start, held = end, 0
            held += n
        encoded += self._encode_together(texts[start:]) if texts else []
        # Arrow would keep the memory of freed arrays for as long as the worker lives.
        pa.default_memory_pool().release_unused()
        return encoded

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        wide = {i: _SPLIT(text) for i, text in enumerate(texts) if _WIDE_GAP(text)}
        order = [i for i in range(len(texts)) if i not in wide] + list(wide)
        strings = pa.large_string()
        parts = pa.chunked_array([
            pc.split_pattern(pa.array([texts[i] for i in order[: len(texts) - len(wide)]], strings), " "),
            pa.array(wide.values(), pa.list_(strings)),
        ])
        ends = np.cumsum(pc.list_value_length(parts).to_numpy())
        starts = np.append(0, ends[:-1])
        distinct = pc.list_flatten(parts).combine_chunks().dictionary_encode()
        chunks, number = distinct.dictionary, distinct.indices.to_numpy().copy()
        # The chunk at the start of a text has no space before it.
        first = chunks.take(pa.array(number[starts]))
        number[starts] = len(chunks) + np.arange(len(first))
        joined = _joined_values(self._ids_of(chunks, first).take(pa.array(number)), np.append(0, ends)).to_pylist()
        return [data for _, data in sorted(zip(order, joined))]

    def _ids_of(self, chunks: pa.Array, first: pa.Array) -> pa.Array:
        """Ids of each of the distinct ``chunks``, after a space, and of those
        that come ``first``."""
        known = pc.index_in(chunks, value_set=self._known)
        is_new = known.is_null()
        new = chunks.filter(is_new)
        found = self._encoded(new, first)
        place = known.fill_null(0).to_numpy().copy()
        self._met[place[~is_new.to_numpy(zero_copy_only=False)]] = True
        place[is_new.to_numpy(zero_copy_only=False)] = len(self._known) + np.arange(len(new))
        place = np.append(place, len(self._known) + np.arange(len(new), len(found)))
        ids = pa.concat_arrays([self._known_ids, found]).take(pa.array(place))
        short = pc.less_equal(pc.binary_length(new), _SHORT)
        self._remember(new.filter(short), found[: len(new)].filter(short))
        return ids

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        """Add ``chunks``, if need be in place of those not met again."""
        if len(self._known) + len(chunks) > REMEMBERED:
            met = pa.array(self._met)
            self._known, self._known_ids = self._known.filter(met), self._known_ids.filter(met)
            self._met = np.zeros(len(self._known), bool)
        room = REMEMBERED - len(self._known)
        self._known = pa.concat_arrays([self._known, chunks[:room]])
        self._known_ids = pa.concat_arrays([self._known_ids, ids[:room]])
        self._met = np.append(self._met, np.zeros(len(self._known) - len(self._met), bool))

    def _encoded(self, chunks: pa.Array, first: pa.Array) -> pa.Array:
        """What ``_ids_of`` returns, from the library."""
        plain = pc.match_substring_regex(chunks, _PLAIN)
        spaced = [" " + chunk for chunk in chunks.filter(pc.invert(plain)).to_pylist()]
        others = pa.concat_arrays([pa.array(spaced, pa.large_string()), first])
        special = pc.match_substring(others, "<|")
        is_ascii = pc.string_is_ascii(chunks)  # translating ASCII alone is faster
        found, order = [], []

        def keep(
            texts: pa.Array, chosen: pa.Array, places: np.ndarray, tokenizer, join: Callable[[list[str]], str],
            separator_id: int, together: int = _JOINED,
        ) -> None:
            order.append(places[chosen.to_numpy(zero_copy_only=False)])
            members = texts.filter(chosen).to_pylist()
            strings = [join(members[at : at + together]) for at in range(0, len(members), together)]
            for at in range(0, len(strings), _STRINGS):
                encodings = tokenizer.encode_batch_fast(strings[at : at + _STRINGS], add_special_tokens=False)
                flat: list[int] = []
                for encoding in encodings:
                    flat += encoding.ids
                    flat.append(separator_id)
                ids = np.array(flat, "<i8")
                ends = np.flatnonzero(ids == separator_id)
                offsets = np.append(0, 4 * (ends - np.arange(len(ends))))
                data = ids[ids != separator_id].astype("<u4")
                found.append(pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))

        at_plain = np.arange(len(chunks))
        at_others = np.append(np.flatnonzero(~plain.to_numpy(zero_copy_only=False)), len(chunks) + np.arange(len(first)))
        separator, separator_id = self._separator
        if self._apart:
            order.append(at_plain[plain.to_numpy(zero_copy_only=False)])
            found.append(self._pieces_encoded(chunks.filter(plain)))
        else:
            keep(chunks, pc.and_(plain, is_ascii), at_plain, self._model, self._seen, self._zero_id)
            keep(chunks, pc.and_(plain, pc.invert(is_ascii)), at_plain, self._model, self._seen, self._zero_id)
        keep(others, pc.invert(special), at_others, self.tokenizer, separator.join, separator_id)
        keep(others, special, at_others, self.tokenizer, "".join, -1, together=1)
        found.append(pa.array([], pa.large_binary()))
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate(order))))

    def _pieces_encoded(self, chunks: pa.Array) -> pa.Array:
        """Ids of each of the plain ``chunks``, whose words and marks the model
        encodes apart, each once."""
        text = _MARKS.sub(r" \g<0> ", "\0".join(chunks.to_pylist())).translate(self._as_seen).replace("\n", " ")
        parts = pc.split_pattern(pa.array(text.split("\0") if len(chunks) else [], pa.large_string()), " ")
        distinct = pc.list_flatten(parts).dictionary_encode()
        ids = [[token.id for token in self._tokenize(piece)] for piece in distinct.dictionary.to_pylist()]
        return _joined_values(_id_bytes(ids).take(distinct.indices), np.append(0, np.cumsum(pc.list_value_length(parts))))

    def _seen(self, chunks: list[str]) -> str:
        """Plain ``chunks`` as the model takes them."""
        text = "\0".join(chunks).translate(self._as_seen).replace("\n", self._line_break)
        return self._space + text.replace("\0", self._between)


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> ChunkEncoder:
    """The worker process's encoder for ``path``, kept between tasks."""
    return ChunkEncoder(path)
