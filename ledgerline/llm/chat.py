"""Formatting conversations of typed parts as training text, reversibly.

A turn is written as `<|turn|>role`, a line feed, its content and `<|end|>`.
Inside roles and texts a backslash guards whatever could be read as a control
string, so the exact turns can be read back. Text parts stand for themselves;
image, audio and document parts become placeholders such as `<|image|>`, and
their references are recorded in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"

# Tokens that one unit of an attachment takes once it is expanded: image tiles, seconds of audio, document pages.
ATTACHMENT_TOKENS = {"image": 256, "audio": 25, "document": 768}

PART = "struct<type:string,text:string,uri:string,units:double>"


def text_part(text: Column) -> Column:
    """The content of a turn that is one plain text."""
    empty = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), empty.alias("uri"), F.lit(None).cast("double").alias("units")))


def escape(text: Column) -> Column:
    """Guard backslashes and every `<|`, so that no control string is left in the text."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _escape_part(text: Column) -> Column:
    """A text part also guards a leading bar, which could end a control string that the part before it began."""
    return F.when(text.startswith("|"), F.concat(F.lit("\\"), escape(text))).otherwise(escape(text))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_role(role: Column) -> Column:
    """Roles also guard line feeds, which end them."""
    return F.replace(escape(F.coalesce(role, F.lit(""))), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    # `\n` stands for a line feed, while `\\n` is a backslash before an n.
    parts = F.transform(F.split(role, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\"), F.lit("")))
    return F.array_join(parts, "\\")


def visit_part(part: Column) -> Column:
    """What one part becomes: its content, and for an attachment its kind, reference and expanded tokens.

    A part of unknown type is treated as text. Units default to 1.
    """
    tokens = F.lit(None).cast("long")
    for kind, each in ATTACHMENT_TOKENS.items():
        tokens = F.when(part["type"] == kind, F.ceil(F.coalesce(part["units"], F.lit(1.0)) * each)).otherwise(tokens)
    placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
    content = F.when(tokens.isNotNull(), placeholder).otherwise(_escape_part(F.coalesce(part["text"], F.lit(""))))
    return F.struct(content.alias("content"), part["type"].alias("type"), part["uri"].alias("uri"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation, from turns with conv_id, turn, role and parts (an array of PART).

    Returns `formatted`; `loss_spans`, the start (from 1) and length in it of every
    assistant content, which training learns; `attachments` in reading order with
    their expanded `tokens`; and the sum `attachment_tokens`. Turns are ordered by
    number, NULL first, and by content where numbers tie. NULL roles and contents
    count as empty, and repeated rows as turns of their own. Other columns are left out.
    """
    visited = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visit_part)
    each = turns.select(
        "conv_id",
        "turn",
        _escape_role(F.col("role")).alias("role"),
        F.array_join(F.transform(visited, lambda v: v["content"]), "").alias("content"),
        F.transform(F.filter(visited, lambda v: v["tokens"].isNotNull()), lambda v: F.struct(v["type"], v["uri"], v["tokens"])).alias("attached"),
    )
    grouped = each.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "content", "attached"))).alias("turns"))
    # Lengths before content: the turn mark, role and line feed; after it: the end mark.
    head = len(TURN) + 1
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def span(state: Column, turn: Column) -> Column:
        at, length = state["next"] + head + F.length(turn["role"]), F.length(turn["content"])
        own = F.array(F.struct(at.alias("start"), length.alias("length")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], own)).otherwise(state["spans"])
        return F.struct((at + length + len(END)).alias("next"), spans.alias("spans"))

    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit("\n"), t["content"], F.lit(END)))
    return grouped.select(
        "conv_id",
        F.array_join(written, "").alias("formatted"),
        F.aggregate("turns", start, span)["spans"].alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text); attachments stay placeholders."""
    # What comes before the first mark is empty.
    parts = F.split(formatted, r"<\|turn\|>")
    written = F.slice(parts, 2, F.size(parts))

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substr(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(END))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(written, read)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"], s["length"]))), "")
