"""Training texts from logs of chat events.

A log holds what happened to each message: streamed pieces of text (``delta``), a new attempt that
discards the text so far (``regenerate``), and replacements of it (``edit``).  Events are brought
together by conversation and message, put in order of ``seq``, and folded into the final message;
then each conversation is rendered with a template that marks turns.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|break|>"

# All control strings begin with "<|".  Inside texts, a backslash is put before the bar, also
# where backslashes stand there already; taking one away restores the text.
_MARK, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_turns(turns: list[dict], learned_role: str = "assistant") -> dict:
    """The text of a conversation, and where the texts to learn from lie in it, in characters."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = START + escape(role).replace("\n", BREAK) + "\n"
        if role == learned_role:
            spans.append({"start": at + len(head), "length": len(text)})
        parts += head, text, END, "\n"
        at += len(head) + len(text) + len(END) + 1
    return {"text": "".join(parts), "loss_spans": spans}


def parse_turns(text: str) -> list[dict]:
    """The turns of a formatted conversation."""
    turns = []
    for block in text.split(START)[1:]:
        role, _, body = block.partition("\n")
        turns.append({"role": unescape(role.replace(BREAK, "\n")),
                      "text": unescape(body[:-len(END) - 1])})
    return turns


def reconstruct(events: DataFrame) -> DataFrame:
    """Final messages, ``conv_id, message, role, text``, from events with the columns ``conv_id,
    message, seq, kind, role, text``.

    Each message is folded apart from the others of its conversation, so that a long one is spread
    over tasks.  The text is that of the last ``edit`` or ``regenerate`` and all later events; of
    events with the same ``seq``, the kind that comes first in the alphabet is taken first.  NULL
    texts add nothing, and the last role that an event names counts.
    """
    event = F.struct("seq", "kind", "text", "role")
    logs = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.filter("log", lambda e: e["kind"].isin("edit", "regenerate"))
    last = F.array_max(F.transform(resets, lambda e: e["seq"]))
    counted = F.filter("log", lambda e: F.col("last").isNull() | (e["seq"] >= F.col("last")))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda role: role.isNotNull())
    return logs.withColumn("last", last).select(
        "conv_id", "message", F.get(F.reverse(roles), F.lit(0)).alias("role"),
        F.array_join(F.transform(counted, lambda e: F.coalesce(e["text"], F.lit(""))), "")
        .alias("text"))


def _formatted(turns: pa.Array) -> pa.Array:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return pa.array(map(format_turns, turns.to_pylist()),
                    pa.struct([("text", pa.string()), ("loss_spans", spans)]))


def _once(function, kind: str):
    """An Arrow function that Spark runs once, even where parts of its result are used apart."""
    return F.arrow_udf(function, kind).asNondeterministic()


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id``, ``text`` and ``loss_spans``, the places of
    the assistant's texts in characters.  Messages follow in order of ``message``."""
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))
    whole = messages.groupBy("conv_id").agg(turns.alias("turns"))
    formatted = _once(_formatted, "struct<text: string, loss_spans: array<"
                                  "struct<start: bigint, length: bigint>>>")
    return (whole.select("conv_id", formatted("turns").alias("made"))
            .select("conv_id", "made.text", "made.loss_spans"))


def _parsed(texts: pa.Array) -> pa.Array:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array((parse_turns(text.as_py()) for text in texts), pa.list_(turn))


def _learned(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(("".join(unescape(text[s["start"]:s["start"] + s["length"]]) for s in found)
                     for text, found in zip(texts.to_pylist(), spans.to_pylist())), pa.string())


def turns_of(text: str | Column) -> Column:
    """The turns of formatted conversations, as an array of ``role`` and ``text``."""
    return _once(_parsed, "array<struct<role: string, text: string>>")(text)


def learned_text(text: str | Column, loss_spans: str | Column) -> Column:
    """All text under the loss mask, joined without anything between."""
    return _once(_learned, "string")(text, loss_spans)
