"""Token counts of whole texts, however long.

A huge text is encoded in overlapping windows.  The counts of two windows are
spliced at a boundary between words that both found at the same place, far
enough from either window's cut; where they find none, the overlap is widened.

Such a boundary is certain: the tokenizers in use split a text into words from
left to right and never look back past a word's start, so two windows that
start a word at the same place agree on everything after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.encoder import TOGETHER, shared_encoder, tokenizer_file
from strata.workspace import table_path

# Characters of a window and of the overlap tried first.
WINDOW = 16_384
OVERLAP = 256
# A special token cut in two may change the words next to it, so boundaries
# this near to a window's cut are not trusted; no special token is longer.
MARGIN = 16


class Window:
    """The tokens of ``text[start:end]``."""

    def __init__(self, tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.n_tokens = len(encoding.ids)
        self._encoding, self._special = encoding, tokenizer.get_added_tokens_decoder()

    def words(self, low: int, high: int) -> dict[int, int]:
        """Start in the text to first token, of the words that start in
        ``low`` .. ``high``, special tokens aside.  The space before a word is
        part of it but not counted to its start."""
        found, previous = {}, None
        each = zip(self._encoding.word_ids, self._encoding.offsets, self._encoding.ids)
        for token, (word, (begin, end), number) in enumerate(each):
            if word != previous and begin < end and low <= self.start + begin <= high and number not in self._special:
                found[self.start + begin] = token
            previous = word
        return found


def count_tokens(tokenizer, text: str, window: int = WINDOW, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, equal to encoding it in one piece with
    ``add_special_tokens=False``."""
    left = Window(tokenizer, text, 0, window)
    # ``first`` is the first token of ``left`` not counted yet; it starts a
    # word of the whole text, at ``begin``.
    total, first, begin, shared = 0, 0, 0, overlap
    while left.end < len(text):
        start = left.end - shared
        if start <= begin:  # the whole window holds no splice: take a longer one
            window, shared = 2 * window, overlap
            left, first = Window(tokenizer, text, begin, begin + window), 0
            continue
        right = Window(tokenizer, text, start, start + max(window, 2 * shared))
        known = left.words(start + MARGIN, left.end - MARGIN)
        common = [p for p in right.words(start + MARGIN, left.end - MARGIN) if p in known and not text[p].isspace() and p > begin]
        if not common:
            shared *= 2
            continue
        place = common[-1]
        total += known[place] - first
        first = right.words(place, place)[place]
        begin = place - (text[place - 1] == " ")
        left, shared = right, overlap
    return total + left.n_tokens - first


def token_count(text: Column, tokenizer: str) -> Column:
    """Column of the tokens in a text; 0 for an empty or null one."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(tokenizer)
        for texts in batches:
            counts = pd.Series(0, index=texts.index, dtype="int64")
            huge = texts.str.len() > WINDOW
            short = texts[~huge]
            for at in range(0, len(short), TOGETHER):
                part = short.iloc[at : at + TOGETHER]
                counts[part.index] = [len(ids) // 4 for ids in encoder.encode(part.tolist())]
            for i, t in texts[huge].items():
                counts[i] = count_tokens(encoder.tokenizer, t)
            yield counts

    return counted(F.coalesce(text, F.lit("")))


def count_documents(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens) of every row.

    Null texts count as empty, repeated rows each give a row, other columns are
    ignored, and an empty table gives no rows.
    """
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return count_documents(docs, tokenizer_file("byte_bpe_50k.json"))
