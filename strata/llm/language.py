"""Language of texts, word by word, with a linear-chain conditional random field.

Every word is scored per language by weights of its affixes, letter n-grams and
itself; learned transitions say how rarely writers switch.  Forward-backward
gives each word's language probabilities, also in code-switched text; a
document's language is the one with most words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.workspace import table_path

# Documents learned from, chosen by a hash of their id.  Their whole texts are
# used, cut into runs of words.
MAX_DOCUMENTS = 800

UNKNOWN = "und"
_RUNS = re.compile(r"[^\W\d_]+").findall
_LETTERS = 12  # letters of a word that its n-grams cover, besides its ending
_TABLE = 1 << 16  # hashed features
_CHAIN = 64  # words labelled together


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; signs such as ``²`` and ``½`` alone are none."""
    return [w for w in _RUNS((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def word_features(words: Sequence[str]) -> np.ndarray:
    """Hashed features of each word, one row per word: prefixes and suffixes of
    one to three letters, letter pairs and triples, and the word itself."""
    n = len(words)
    front = np.array(words, f"<U{_LETTERS}").view(np.uint32).reshape(n, _LETTERS).astype(np.uint64)
    back = np.array([w[:-4:-1] for w in words], "<U3").view(np.uint32).reshape(n, 3).astype(np.uint64)
    columns = []

    def add(kind: int, letters: np.ndarray) -> None:
        value = np.full(n, kind + 1, np.uint64)
        for column in letters.T:
            value = (value ^ column) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        columns.append((value % np.uint64(_TABLE - 1) + np.uint64(1)) * (letters[:, -1] > 0))  # 0: no such part

    for size in (1, 2, 3):
        add(size, front[:, :size])
        add(3 + size, back[:, :size])
    for size in (2, 3):
        for at in range(_LETTERS - size + 1):
            add(6 + size, front[:, at : at + size])
    add(9, np.concatenate([front, back, np.ones((n, 1), np.uint64)], axis=1))
    return np.stack(columns, axis=1).astype(np.int32)


def marginals(scores: np.ndarray, present: np.ndarray, switch: np.ndarray) -> np.ndarray:
    """Forward-backward: each word's label probabilities.

    ``scores`` is (chains, words, labels), ``present`` marks real words, which
    come first in a chain, and ``switch`` holds transition scores.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(switch)
    chains, length, labels = scores.shape
    ahead = np.empty_like(emit)
    now = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    ahead[:, 0] = now
    for t in range(1, length):
        now = (now @ move) * emit[:, t]
        now /= now.sum(axis=1, keepdims=True)
        ahead[:, t] = now
    after = np.ones((chains, labels))
    for t in range(length - 1, -1, -1):
        ahead[:, t] *= after
        if t:
            after = np.where(present[:, t, None], (emit[:, t] * after) @ move.T, 1.0)
            after /= after.sum(axis=1, keepdims=True)
    return ahead / ahead.sum(axis=2, keepdims=True)


@dataclass
class LanguageModel:
    """``languages`` in ascending order; without any, all texts are unknown."""

    languages: list[str]
    weights: np.ndarray
    switch: np.ndarray

    def scores(self, words: Sequence[str]) -> np.ndarray:
        return self.weights[word_features(words)].sum(axis=1)

    def words(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(text number, language probabilities) of every word of ``texts``."""
        found = [words_of(t) for t in texts]
        sizes = np.array([len(w) for w in found])
        of_text = np.repeat(np.arange(len(texts)), sizes)
        if not len(of_text):
            return of_text, np.zeros((0, len(self.languages)))
        which, distinct = pd.factorize(np.array([w for ws in found for w in ws], object))
        place = np.arange(len(of_text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        chains = -(-sizes // _CHAIN)
        chain = np.repeat(np.cumsum(chains) - chains, sizes) + place // _CHAIN
        table = np.zeros((chains.sum(), _CHAIN, len(self.languages)))
        present = np.zeros(table.shape[:2], bool)
        table[chain, place % _CHAIN] = self.scores(distinct)[which]
        present[chain, place % _CHAIN] = True
        return of_text, marginals(table, present, self.switch)[chain, place % _CHAIN]

    def predict(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """``lang_pred`` and ``score`` (mean probability of that language over
        the words); ``und`` and 0 for texts without letters."""
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        of_text, chances = self.words(texts)
        count = np.bincount(of_text, minlength=len(texts))
        mean = np.stack([np.bincount(of_text, c, len(texts)) for c in chances.T], axis=1) / np.maximum(count, 1)[:, None]
        best = mean.argmax(axis=1)
        names = np.where(count > 0, np.array(self.languages, object)[best], UNKNOWN)
        return pd.DataFrame({"lang_pred": names, "score": np.where(count > 0, np.minimum(mean.max(axis=1), 1.0), 0.0)})


def learn(runs: Sequence[tuple[str, list[str]]], epochs: int = 8, rate: float = 0.3) -> LanguageModel:
    """Fit to ``runs`` of (language, words), joined into code-switched chains,
    by gradient steps on the chains' likelihood."""
    languages = sorted({lang for lang, words in runs if words})
    weights, switch = np.zeros((_TABLE, len(languages))), np.zeros((len(languages),) * 2)
    rng = np.random.default_rng(5)
    runs = [runs[i] for i in rng.permutation(len(runs))]
    words = [w for _, ws in runs for w in ws]
    labels = np.array([languages.index(lang) for lang, ws in runs for _ in ws], np.int64)
    if len(words) < _CHAIN:  # too little for one whole chain
        repeat = -(-_CHAIN // max(1, len(words)))
        words, labels = words * repeat, np.tile(labels, repeat)
    n = len(words) // _CHAIN
    if not n:
        return LanguageModel([], weights, switch)
    parts = word_features(words[: n * _CHAIN]).reshape(n, _CHAIN, -1)
    truth = np.eye(len(languages))[labels[: n * _CHAIN]].reshape(n, _CHAIN, -1)
    present = np.ones((n, _CHAIN), bool)
    seen, moved = np.full(weights.shape, 1e-6), np.full(switch.shape, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(n)
        for batch in np.array_split(order, -(-n // 128)):
            chance = marginals(weights[parts[batch]].sum(axis=2), present[batch], switch)
            error = truth[batch] - chance
            rows = parts[batch].reshape(-1)
            spread = np.repeat(error.reshape(-1, len(languages)), parts.shape[2], axis=0)
            step = np.stack([np.bincount(rows, c, _TABLE) for c in spread.T], axis=1) / len(batch) - 1e-5 * weights
            seen += step**2
            weights += rate * step / np.sqrt(seen)
            expected = np.einsum("nti,ntj->ij", chance[:, :-1], chance[:, 1:])
            turn = (np.einsum("nti,ntj->ij", truth[batch][:, :-1], truth[batch][:, 1:]) - expected) / len(batch)
            moved += turn**2
            switch += 0.1 * turn / np.sqrt(moved)
        weights[0] = 0
    return LanguageModel(languages, weights.astype(np.float32), np.clip(switch, -6, 6))


def fit(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> LanguageModel:
    """Learn from up to ``max_documents`` of ``docs`` (``doc_id``, ``text``,
    ``lang``; rows with a null are left out)."""
    chosen = docs.select("doc_id", "lang").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(max_documents)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, lang in zip(batch["doc_id"], batch["text"], batch["lang"]):
                words, rng, at = words_of(text), np.random.default_rng(abs(int(key))), 0
                while at < len(words):
                    end = at + int(rng.integers(4, 32))
                    rows.append((int(key), lang, words[at:end]))
                    at = end
            yield pd.DataFrame(rows, columns=["doc_id", "lang", "words"])

    # At most max_documents ids are sent out.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
    found = sample.mapInPandas(runs, "doc_id long, lang string, words array<string>").collect()
    return learn(sorted((r["lang"], list(r["words"])) for r in found))


def predicted(text: Column, model: LanguageModel, together: int = 500) -> Column:
    """Struct of ``lang_pred`` and ``score`` for whole texts."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values = texts.tolist()
            yield pd.concat(
                [model.predict(values[i : i + together]) for i in range(0, len(values), together)], ignore_index=True
            )

    return predict(text)


def held_out(key: str = "doc_id") -> Column:
    """A quarter of all documents, never used for learning."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def run_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = fit(docs.filter(~held_out()).select("doc_id", "text", "lang"))
    named = docs.select("doc_id", held_out().alias("held_out"), predicted(F.col("text"), model).alias("p"))
    return named.select("doc_id", "held_out", "p.lang_pred", "p.score")
