"""Language proportions of documents, as mixtures fitted by expectation-maximisation.

A document's words are taken in short phrases, and each phrase has a likelihood
under every language from its letter trigrams. EM estimates which share of the
phrases each language wrote. Languages leave the mixture one by one as long as
the likelihood, less a penalty for every language kept, gets no worse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import code_points, column_function, letter_table, runs, slices, SLICE_CHARS

UNKNOWN = "und"

# Trigrams are hashed to so many counters.
HASHED = 1 << 16
PHRASE_WORDS = 4
ITERATIONS = 8
# Log-likelihood that another language has to gain for a document, and for each doubling of its phrases.
PENALTY, PENALTY_PER_DOUBLING = 4.0, 0.5


@dataclass
class LanguageModel:
    """Log-likelihoods of hashed letter trigrams under each language."""

    names: list[str]
    trigrams: np.ndarray  # language x hash, float32


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all words, where each word starts among them, and each word's text.

    Words are runs of letters in lower case. Each also has a trigram that holds
    its end, so a word of n letters has n + 1.
    """
    codes, starts = code_points([t.lower() for t in texts])
    letters = letter_table()[codes]
    begins, ends = runs(letters)
    inside = letters.copy()
    inside[ends] = True  # every text is followed by a line feed, so an end is never past the last character
    kept = np.where(letters, codes, 0).astype(np.uint32)
    mixed = kept * np.uint32(0x9E3779B1)
    mixed[1:] += kept[:-1] * np.uint32(0x85EBCA77)
    mixed[2:] += np.where(kept[1:-1] != 0, kept[:-2], 0) * np.uint32(0xC2B2AE3D)
    hashed = ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16))[inside]
    sizes = ends - begins + 1
    return hashed, np.cumsum(sizes) - sizes, np.searchsorted(starts, begins, side="right") - 1


def learn_languages(labelled: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Learn from rows with text and lang; rows where either is NULL are left out.

    Each language is learned from about `per_language` of its documents, chosen
    by a hash of the text, so a task never holds more than those.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, HASHED), np.float32))
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, per_language / count)).otherwise(share)
    # The hash decides apart from the sources and ids of documents.
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def count_trigrams(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(HASHED)
        texts = rows["text"].tolist()
        for i, j in slices([len(t) for t in texts], SLICE_CHARS):
            total += np.bincount(trigrams(texts[i:j])[0], minlength=HASHED)
        likelihood = np.log((total + 0.1) / (total.sum() + 0.1 * HASHED))
        return pd.DataFrame({"lang": [key[0]], "trigrams": [likelihood.astype(np.float32)]})

    learned = chosen.groupBy("lang").applyInPandas(count_trigrams, "lang string, trigrams array<float>")
    rows = sorted(learned.collect())
    return LanguageModel([r["lang"] for r in rows], np.array([r["trigrams"] for r in rows], np.float32))


def fit_mixtures(likelihood: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EM over phrases: the language proportions of each document, and whether each language was kept.

    `likelihood` is phrase x language, log-scaled; `starts` is the first phrase
    of every document, and every document has one.
    """
    sizes = np.diff(np.append(starts, len(likelihood)))
    top = likelihood.max(axis=1, keepdims=True)
    chances = np.exp(likelihood - top)
    kept = np.ones((len(starts), chances.shape[1]), bool)
    shares = np.full(kept.shape, 1 / kept.shape[1])

    def fit(shares: np.ndarray, chances: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.cumsum(sizes) - sizes
        for _ in range(ITERATIONS):
            weighted = np.repeat(shares, sizes, axis=0) * chances
            weighted /= weighted.sum(axis=1, keepdims=True) + 1e-300
            shares = np.add.reduceat(weighted, starts, axis=0) / sizes[:, None]
        total = np.log((np.repeat(shares, sizes, axis=0) * chances).sum(axis=1) + 1e-300)
        return shares, np.add.reduceat(total, starts)

    shares, fitted = fit(shares, chances, sizes)
    penalty = PENALTY + PENALTY_PER_DOUBLING * np.log2(sizes)
    open_ = np.arange(len(starts))
    for _ in range(chances.shape[1] - 1):
        least = np.where(kept[open_], shares[open_], np.inf).argmin(axis=1)
        fewer = shares[open_]
        fewer[np.arange(len(open_)), least] = 0
        fewer /= fewer.sum(axis=1, keepdims=True)
        rows = np.repeat(np.isin(np.arange(len(starts)), open_), sizes)
        fewer, without = fit(fewer, chances[rows], sizes[open_])
        better = without + penalty[open_] >= fitted[open_]
        open_, least = open_[better], least[better]
        kept[open_, least] = False
        shares[open_], fitted[open_] = fewer[better], without[better]
        if len(open_) == 0:
            break
    return shares, kept


RESULT = "struct<lang:string,score:double,languages:array<struct<lang:string,share:double>>>"


def infer_languages(model: LanguageModel, text: Column) -> Column:
    """The main language of each text, its share of the text, and all languages found with their shares.

    A NULL text, one without letters, and every text under a model without
    languages give UNKNOWN with score 0 and no languages.
    """
    names = np.array([*model.names, UNKNOWN], object)

    def infer(texts: list[str | None]) -> pa.Array:
        lang, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        found: list[list[dict]] = [[] for _ in texts]
        hashed, words, owner = trigrams([t or "" for t in texts])
        if len(words) and model.names:
            # Every PHRASE_WORDS-th word of a document starts a phrase.
            documents, first = np.unique(owner, return_index=True)
            place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
            phrase = np.flatnonzero(place % PHRASE_WORDS == 0)
            likelihood = np.stack([np.add.reduceat(t[hashed], words[phrase]) for t in model.trigrams], axis=1)
            shares, kept = fit_mixtures(likelihood.astype(np.float64), np.searchsorted(phrase, first))
            lang[documents], score[documents] = shares.argmax(axis=1), shares.max(axis=1)
            for i, own, keep in zip(documents, shares.tolist(), kept, strict=True):
                found[i] = [{"lang": model.names[j], "share": own[j]} for j in np.flatnonzero(keep)]
        columns = [pa.array(names[lang], pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(found, _LANGUAGES)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "languages"])

    return column_function(infer, RESULT)(text)


_LANGUAGES = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
