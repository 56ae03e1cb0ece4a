"""Finding credentials in texts by their form, and passwords by the cost of guessing them.

Three forms are reported wherever they occur. Other values count only after
words such as `password:` or inside a URL's login, and only if guessing them is
costly. The cost is the cheapest way to build the value from words, dates,
repeats, keyboard walks and single characters, found by dynamic programming.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from ledgerline.llm.texts import column_function
from ledgerline.llm.words import WORDS

# Assigned values, access keys and hexadecimal keys, with the length a match (for the first, its value) needs.
# The lookahead names the letters that a keyword starts with, so that most places are passed quickly.
FORMS = (
    ("assign", re.compile(r"""(?=[PpSsTtAa])(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+()"), 18),
    ("hex", re.compile(r"[0-9a-f]{16,}()"), 16),
)
GUESSED = "password"

# What may stand before the colon or equals sign of a password, and the password after it: after a word, or in the login of a URL.
AFTER_WORD = (
    re.compile(r"""(?ai:password|passwd|passphrase|pwd|secret|token|api_?key|credential|login)["']?\s{0,4}$"""),
    re.compile(r"""\s{0,4}["']?([^\s"'<>,;]{6,})"""),
)
IN_LOGIN = re.compile(r"://[^\s:/@]{1,64}$"), re.compile(r"([^\s:/@]{6,})(?=@)")
LEAST_CHARS = 6
CONTEXT_CHARS = 72

# Guesses, as a power of ten, from which a password counts as a secret.
COSTLY = 10.0

# Words often used in passwords and placeholders, most frequent first.
COMMON_WORDS = (
    "password pass word admin root user test login welcome letmein master monkey dragon shadow sunshine princess "
    "football baseball superman batman hello love secret token key api access example sample demo default change "
    "changeme guest qwerty abc none null true false your here this that the and for you my me new old summer winter "
    "spring autumn january february march april may june july august september october november december monday "
    "friday sunday company server system database secure service account private public local host dev prod stage"
).split()
WORD_COST = {word: math.log10(i + 2) for i, word in enumerate(COMMON_WORDS)}
OTHER_WORD = 4.5  # any other word of the dictionary
LONGEST_WORD = max(map(len, WORDS))

WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "qwertzuiop", "azertyuiop")

_WORD = re.compile(r"[^\W\d_]{3,}")
_DATE = re.compile(r"(?=((?:19|20)\d\d(?:[-/.]?\d{1,2}[-/.]?\d{1,2})?|\d{1,2}[-/.]?\d{1,2}[-/.]?(?:19|20)?\d\d))")
# Scripts beyond ASCII often write whole sentences without a space; such text is no password.
_FOREIGN = re.compile(r"[^\x00-\x7F]{2,}")
FOREIGN_TEXT = 0.3
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)


@dataclass(frozen=True)
class Secret:
    """A span of a text in code points, end exclusive; its value starts at `value` and runs to the end."""

    kind: str
    start: int
    end: int
    value: int


def _walks(value: str) -> list[tuple[int, int]]:
    """Spans of at least 3 characters that follow a keyboard row or the alphabet in one direction."""
    low, found, start, step = value.lower(), [], 0, 0
    for i in range(1, len(low) + 1):
        way = 0
        if i < len(low):
            pair = low[i - 1] + low[i]
            way = 1 if any(pair in w for w in WALKS) else -1 if any(pair[::-1] in w for w in WALKS) else 0
        if way == 0 or way != step:
            if i - start >= 3 and step:
                found.append((start, i))
            start, step = i - 1 if way else i, way
    return found


def _character_cost(c: str) -> float:
    if c in "-_. ":
        return 0.3
    return 1.0 if c.isdigit() else math.log10(26) if c.isascii() and c.isalpha() else math.log10(33)


def guess_costs(run: str) -> list[float]:
    """Guesses needed for run[i:] at every i, as a power of ten, each by its cheapest segmentation."""
    pieces: dict[int, list[tuple[int, float]]] = {}

    def offer(start: int, end: int, cost: float) -> None:
        pieces.setdefault(start, []).append((end, cost))

    for m in _WORD.finditer(run):
        # Only known words are cheap; all other letters cost as much as trying them out.
        for i in range(len(m[0])):
            for j in range(i + 2, min(len(m[0]), i + LONGEST_WORD) + 1):
                part = m[0][i:j]
                word = part.lower()
                if word in WORD_COST or word in WORDS:
                    case = 0.0 if part == word else 0.3 if part in (word.upper(), word.capitalize()) else 0.3 * len(word)
                    offer(m.start() + i, m.start() + j, WORD_COST.get(word, OTHER_WORD) + case)
    for m in _DATE.finditer(run):
        offer(m.start(), m.end(1), math.log10(366 * 100) if m.end(1) - m.start() > 4 else 2.0)
    for m in _REPEAT.finditer(run):
        unit = sum(map(_character_cost, m[1]))
        for start in range(m.start(), m.end() - len(m[1]), len(m[1])):
            offer(start, m.end(), unit + math.log10((m.end() - start) / len(m[1])))
    for first, end in _walks(run):
        for start in range(first, end - 2):
            offer(start, end, 1.5 + math.log10(end - start))
    for m in _FOREIGN.finditer(run):
        for start in range(m.start(), m.end() - 1):
            offer(start, m.end(), FOREIGN_TEXT)

    best = [0.0] * (len(run) + 1)
    for start in reversed(range(len(run))):
        best[start] = best[start + 1] + _character_cost(run[start])
        for end, cost in pieces.get(start, ()):
            best[start] = min(best[start], best[end] + cost)
    return best


def guess_cost(value: str) -> float:
    """Guesses needed for a value, as a power of ten, by its cheapest segmentation."""
    return guess_costs(value)[0]


# Where a password may follow.
_SIGN = re.compile("[:=]")


def find_secrets(text: str) -> list[Secret]:
    """All secrets of a text by start, then kind: the forms in their order, guessed passwords last."""
    found = []
    for order, (kind, pattern, least) in enumerate(FORMS):
        for m in pattern.finditer(text):
            value = m.start(1) if m[1] else m.start()
            if m.end() - value >= least:
                found.append((m.start(), order, Secret(kind, m.start(), m.end(), value)))
    covered = {s.end for _, _, s in found}
    # The last unbroken run with a password in it: later signs in the same run share its end and costs.
    first, last, costs = 0, 0, [0.0]
    for sign in _SIGN.finditer(text):
        before, at = text[max(0, sign.start() - CONTEXT_CHARS) : sign.start()], sign.end()
        if AFTER_WORD[0].search(before):
            if not first <= at < last and (m := AFTER_WORD[1].match(text, at)):
                (first, last), costs = m.span(1), guess_costs(m[1])
                at = first
            if first <= at <= last - LEAST_CHARS and last not in covered and costs[at - first] >= COSTLY:
                found.append((at, len(FORMS), Secret(GUESSED, at, last, at)))
                continue
        if IN_LOGIN[0].search(before) and (m := IN_LOGIN[1].match(text, sign.end())):
            start, end = m.span(1)
            if end not in covered and guess_cost(m[1]) >= COSTLY:
                found.append((start, len(FORMS), Secret(GUESSED, start, end, start)))
    return [secret for _, _, secret in sorted(found, key=lambda f: f[:2])]


def redact(text: str) -> str:
    """The text with every secret value replaced by its kind in brackets; a text without secrets stays as it is."""
    out, at = [], 0
    for s in sorted(find_secrets(text), key=lambda s: s.value):
        if s.value >= at:
            out += [text[at : s.value], f"[{s.kind}]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


SPANS = "array<struct<kind:string,start:int,end:int,value:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int32())]))


def secret_spans(text: Column) -> Column:
    """The secrets of each text in order; none for NULL."""

    def find(texts: list[str | None]) -> pa.Array:
        return pa.array([[vars(s) for s in find_secrets(t or "")] for t in texts], _SPANS)

    return column_function(find, SPANS)(text)


def redact_secrets(text: Column) -> Column:
    """Each text with its secret values replaced; NULL stays NULL."""

    def replace(texts: list[str | None]) -> pa.Array:
        return pa.array([t if t is None else redact(t) for t in texts], pa.string())

    return column_function(replace, "string")(text)
