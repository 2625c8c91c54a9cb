"""Chat formatting with a verified round trip.

A conversation is rendered as one text in which every turn reads

    <|im_start|>ROLE newline TEXT <|im_end|> newline

The rendered text is parsed again and compared with the source. Where a text
holds control strings of its own, so that the parser would reject it or
recover something else, the conversation's texts are escaped and rendered once
more: a backslash goes behind the first bracket of each control string, after
any that are there. Parsing takes one away again, so every text comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

# Control strings of common chat templates, in two parts between which backslashes are put.
OPENING, REST = r"([<\[])", r"(\||/?s>|/?INST\])"

TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"(\\*)" + REST, r"$1\\$2$3")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, OPENING + r"\\(\\*)" + REST, r"$1$2$3")


def _render(turns: Column) -> Column:
    piece = lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"), t["text"], F.lit(END + "\n"))
    return F.array_join(F.transform(turns, piece), "")


def parse_chat(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a rendered conversation; the text is null where a control string is left in it."""
    parts = [F.regexp_extract_all(formatted, F.lit(TURN), F.lit(i)) for i in (1, 2)]
    text = lambda t: F.when(~t.rlike(OPENING + REST), _unescape(t))
    return F.zip_with(*parts, lambda r, t: F.struct(F.try_url_decode(r).alias("role"), text(t).alias("text")))


def _loss_spans(turns: Column) -> Column:
    """Where the learned texts lie in the rendered turns, in characters from 0."""
    at = lambda s, t: s["at"] + len(START) + 1 + F.length(F.url_encode(t["role"]))
    span = lambda s, t: F.array(F.struct(at(s, t).alias("start"), F.length(t["text"]).alias("length")))
    step = lambda s, t: F.struct(
        (at(s, t) + F.length(t["text"]) + len(END) + 1).alias("at"),
        F.when(t["role"] == LEARNED_ROLE, F.concat(s["spans"], span(s, t))).otherwise(s["spans"]).alias("spans"),
    )
    none = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``formatted``, ``loss_spans`` and ``exact``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. ``loss_spans`` lists
    start and length, in characters of ``formatted``, of every text that the
    model learns from; ``exact`` tells that the parsed turns equal the source.
    Turns go by ``turn``, null first, and ties by role and text; repeated rows
    are turns of their own. Null roles and texts count as empty, and rows
    without ``conv_id`` make up one conversation.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("rows"))
    turns = rows.select("conv_id", F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))

    plain = turns.withColumn("plain", _render(F.col("turns")))
    plain = plain.withColumn("clear", F.coalesce(parse_chat(F.col("plain")) == F.col("turns"), F.lit(False)))
    escaped = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), _escape(t["text"]).alias("text")))
    safe = plain.withColumn("safe", F.when(F.col("clear"), F.col("turns")).otherwise(escaped))
    done = safe.withColumn("formatted", F.when(F.col("clear"), F.col("plain")).otherwise(_render(F.col("safe"))))
    exact = F.coalesce(parse_chat(F.col("formatted")) == F.col("turns"), F.lit(False))
    return done.select("conv_id", "formatted", _loss_spans(F.col("safe")).alias("loss_spans"), exact.alias("exact"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of what the output of :func:`format_chats` says when it is read back."""
    turns = parse_chat(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss_spans", lambda s: _unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    read = formatted.withColumn("turns", turns).withColumn("learned", F.array_join(masked, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "exact",
    )
