"""Host rules, spelling variants and hard negatives on small invented corpora, against brute force."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives as mining
from ledgerline.llm import spellings
from ledgerline.llm.host_rules import COUNTS, count_traits, judge_by_host

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def traits(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    return dict(zip(COUNTS, counts, strict=True))


def test_traits_equal_brute_force():
    rng = random.Random(1)
    # Invented texts of few characters repeat words, lines and windows; U+0085 is no white space here.
    texts = [None, "", " \n ", "la " * 9000] + ["".join(rng.choices("ab é\x85#\n \t", k=rng.randrange(70))) for _ in range(2000)]
    assert count_traits(texts).to_pylist() == [traits(t) for t in texts]
    assert count_traits([]).to_pylist() == []


def test_hosts_with_many_failures_lose_all_documents(spark):
    good, bad = " ".join(f"word{i}" for i in range(60)), "too short"
    hosts = {"fine": [good] * 300 + [bad] * 10, "poor": [bad] * 250 + [good] * 50, "tiny": [bad] * 2, None: [good, None, bad]}
    hosts |= {f"host{i}": [good] * 10 + [bad] for i in range(150)}
    rows = [(i, t, h, "x", 1) for i, (h, t) in enumerate((h, t) for h, texts in hosts.items() for t in texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, site string, host string, documents int")
    found = judge_by_host(documents, F.col("site")).collect()
    site = {r[0]: r[2] for r in rows}
    assert len(found) == len(rows)
    # Two failures of two say little, so the small host keeps its documents.
    assert {site[r.doc_id] for r in found if not r.host_kept} == {"poor"}
    assert {r.host_rate is None for r in found if site[r.doc_id] is None} == {True}
    rate = {site[r.doc_id]: r.host_rate for r in found}
    assert 10 / 310 < rate["fine"] < rate["tiny"] < 0.5 < rate["poor"] < 250 / 300
    assert judge_by_host(documents.limit(0), F.col("site")).collect() == []


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("cell_words", [16384, 40])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spellings, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spellings, "LEAF_WORDS", 8)
    rng = random.Random(5)
    # Invented words with variants, accents included; one word is very long.
    words = ["".join(rng.choices("abeéÉß", k=rng.randrange(5, 9))) for _ in range(60)] + ["e" * 3000, "e" * 3001]
    texts = [None, "", "12 -- ·"]
    for word in words:
        texts.append(", ".join([word] * rng.choice([2, 3, 30, 400])))
        for _ in range(4):
            at = rng.randrange(len(word))
            texts.append(f"{word[:at]}{rng.choice(['', 'a', 'ab'])}{word[at + 1:]} " * rng.choice([1, 2, 25]))
    lower = str.maketrans("ABE", "abe")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}
    links = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in links.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    documents = spark.createDataFrame([(t, "w", 0) for t in texts], "text string, word string, n int")
    rule = spellings.Spelling(least_chars=5)
    found = {r.word: tuple(r)[1:] for r in spellings.spelling_variants(documents, rule).collect()}
    assert found == {w: (form[w], root(w), n, len(links[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[f] for f in form.values() if f)  # some chain has two steps
    assert spellings.spelling_variants(documents.limit(0)).collect() == []


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_VALUES", 200)
    monkeypatch.setattr(mining, "TREE_ANCHORS", 7)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) + (i % 3 == k) for k in range(4)], rng.choice("abc")) for i in range(200)]
    # Repeated vectors tie; huge components need exact whole numbers; the rest takes no part or has other lengths.
    rows += [(200 + i, rows[0][1], "b") for i in range(5)] + [(210, [3e8, 2e8, 1.0, 0.0], "a"), (211, [2e8, 2e8, 1.0, 0.5], "b")]
    rows += [(212, None, "a"), (213, [1.0, None, 1.0, 1.0], "a"), (214, [math.nan] * 4, "a"), (215, [], "a"), (216, [1.0] * 4, None)]
    rows += [(217, [1.0, 2.0], "a"), (218, [1.0, 1.0], "a"), (219, [1.0, 0.5], "b"), (None, [1.0] * 4, "a")]
    able = [r for r in rows if r[0] is not None and r[2] and r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {r[0]: [math.floor(256 * x) for x in r[1]] for r in able}
    expected = []
    for anchor, vector, label in able:
        if anchor % 5 and anchor < 200:
            continue
        others = [r for r in able if r[0] != anchor and len(r[1]) == len(vector)]
        score = {r[0]: sum(a * b for a, b in zip(whole[anchor], whole[r[0]], strict=True)) for r in others}
        order = sorted(others, key=lambda r: (-score[r[0]], r[0]))
        for positive in [r[0] for r in order if r[2] == label][:5]:
            fits = [r[0] for r in order if r[2] != label and 50 * score[positive] <= 100 * score[r[0]] <= 95 * score[positive]]
            expected += [(anchor, positive, k, n, score[positive], score[n]) for k, n in enumerate(fits[:3], 1)]
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, label string, shard int, rank int")
    anchors = vectors.where("vec_id % 5 = 0 or vec_id >= 200")
    found = mining.hard_negatives(vectors, anchors.union(anchors.limit(3))).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert any(e[0] >= 210 for e in expected)
    assert mining.hard_negatives(vectors.limit(0), anchors).collect() == []
    assert mining.hard_negatives(vectors, anchors.limit(0)).collect() == []
