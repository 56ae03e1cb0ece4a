"""Quality rules judged by host: hosts whose documents fail a rule too often are left out whole.

Rules are counted per document and failures summed per host. A small host's
failure rate says little by itself, so rates are shrunk towards the rate of all
hosts with an empirical beta prior: the more hosts differ beyond chance, the
weaker the prior. Hosts with a high shrunk rate pass their verdict on to all
their documents.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import WORD, code_points, column_function, runs
from ledgerline.session import materialize

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# The verdicts of a host are spread over so many keys, so that no task gets all documents of a large host.
SPREAD = 32

# What a document fails by, as SQL conditions over its COUNTS.
SHORT = "n_words < 50"
REPETITIVE = "100 * n_repeat_words > 50 * n_words"
RULES = {
    "short": SHORT,
    "repetitive": REPETITIVE,
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars not between 3 * n_words and 10 * n_words",
}


@dataclass(frozen=True)
class HostRules:
    """Rules over a document's COUNTS by name, and the shrunk failure rate from which a host is left out."""

    rules: Mapping[str, str] = field(default_factory=lambda: RULES)
    most_failing: float = 0.5


def count_traits(texts: list[str | None]) -> pa.Array:
    """COUNTS of each text: words, characters in words, symbols, repeated lines, and words in repeated 3-word windows."""
    texts = [t or "" for t in texts]
    if not texts:
        return pa.array([], pa.struct([(name, pa.int64()) for name in COUNTS]))
    codes, starts = code_points(texts)
    in_word = ~np.isin(codes, [ord(c) for c in SPACES])
    word_starts, _ = runs(in_word)
    owner = np.searchsorted(starts, word_starts, "right") - 1
    words = pa.array(re.findall(WORD, "\n".join(texts)), pa.string())
    word = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    lines = [[line for line in t.split("\n") if line.strip(SPACES)] for t in texts]
    columns = [
        np.bincount(owner, minlength=len(texts)),
        np.add.reduceat(in_word.astype(np.int64), starts),
        np.add.reduceat(np.isin(codes, [ord(c) for c in SYMBOLS]).astype(np.int64), starts),
        np.array([len(own) - len(set(own)) for own in lines]),
        np.bincount(owner[_in_repeated_windows(word, owner)], minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def _in_repeated_windows(word: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words lie in a window of three that occurs twice or more in their own text."""
    repeated = np.zeros(len(word), bool)
    at = np.flatnonzero(owner[2:] == owner[:-2]) if len(word) > 2 else np.empty(0, np.int64)
    if len(at) == 0:
        return repeated
    n = int(word.max()) + 1
    pair, last = word[at] * n + word[at + 1], owner[at] * n + word[at + 2]
    order = np.lexsort((last, pair))
    same = (np.diff(pair[order]) == 0) & (np.diff(last[order]) == 0)
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    for k in range(3):
        repeated[at[twice] + k] = True
    return repeated


def shrunk_rates(hosts: DataFrame, rules: list[str]) -> DataFrame:
    """Failure rates of hosts under a beta prior fitted to them all.

    `hosts` has one row per host with `documents` and a count of failures per
    rule; the counts are replaced by rates. The prior's mean is the mean rate of
    hosts. Its weight follows from how often two documents of one host fail
    together, beyond what that mean rate explains. Hosts count alike, so a very
    large one does not set the prior alone.
    """
    n = F.col("documents").cast("double")
    means = []
    for r in rules:
        f = F.col(r).cast("double")
        means += [F.avg(f / n).alias(r), F.avg(f * (f - 1) / (n * (n - 1))).alias(f"both_{r}")]
    # A single document tells nothing about how alike the documents of a host are.
    prior = hosts.where("documents > 1").agg(*means).first()
    rates = []
    for r in rules:
        mean, both = prior[r] or 0.0, prior[f"both_{r}"] or 0.0
        alike = (both - mean * mean) / (mean * (1 - mean)) if 0 < mean < 1 else 0.0
        weight = 1 / min(max(alike, 1e-6), 1.0) - 1  # of so many documents
        rates.append(((F.col(r) + mean * weight) / (n + weight)).alias(r))
    return hosts.select("host", "documents", *rates)


def judge_by_host(documents: DataFrame, host: Column, rules: HostRules | None = None) -> DataFrame:
    """Traits and verdict of every document (doc_id, text), with hosts given by a column.

    Returns doc_id, COUNTS, `host_rate` (the highest shrunk failure rate of the
    document's host) and `host_kept`. A NULL text counts as empty. Documents
    without a host have a NULL rate and are kept. Rows that repeat a doc_id are
    judged one by one. Other columns are ignored.
    """
    rules = rules or HostRules()
    traits = column_function(count_traits, "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">", once=True)
    counted = documents.select("doc_id", host.cast("string").alias("host"), traits(F.col("text")).alias("traits"))
    counted = materialize(counted.select("doc_id", "host", "traits.*"))
    names = [f"fails_{r}" for r in rules.rules]
    failures = [F.count_if(F.expr(failed)).alias(n) for n, failed in zip(names, rules.rules.values(), strict=True)]
    hosts = counted.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("documents"), *failures)
    worst = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    rated = shrunk_rates(materialize(hosts), names).select("host", worst.cast("double").alias("host_rate"))
    rated = rated.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    judged = counted.withColumn("part", part).join(rated, ["host", "part"], "left")
    kept = F.coalesce(F.col("host_rate") <= rules.most_failing, F.lit(True))
    return judged.select("doc_id", *COUNTS, "host_rate", kept.alias("host_kept"))
