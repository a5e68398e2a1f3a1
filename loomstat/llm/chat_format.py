"""Rebuild chat conversations from event logs and render them as training texts.

A log holds one row per event.  Its ``kind`` is one of

- ``delta``: text that continues a message, as it was streamed
- ``edit``: text that replaces all of the message so far
- ``regenerate``: the message starts again from nothing
- ``delete``: the message is taken back

Events are folded per message in sequence order, so a message of many deltas is
joined apart from the rest of its conversation.  The messages are then ordered by
their first event and rendered as ``<|im_start|>role``, a line feed, the text,
``<|im_end|>`` and a line feed.

Control strings cannot be forged.  Inside a text or role, ``<|`` is written
``<\\|``, and each further backslash between ``<`` and ``|`` gets one more, which
:func:`unescape` undoes.  A line feed in a role is written ``<\\n``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log with ``conv_id, message_id, seq, kind, role, text``.

    Gives ``conv_id, message_id, place`` (the message's first ``seq``), ``role``
    and ``text``.  Null texts count as empty.  The latest role that is not null
    holds; a message without one has an empty role.  Events with equal ``seq`` are
    taken in the order of kind and text, and repeated events count as often as
    they are stored.  Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    restart = F.when(F.col("kind").isin("edit", "regenerate", "delete"), F.struct("seq", "kind"))
    said = F.when(F.col("kind") != "regenerate", text).otherwise("")
    folded = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("place"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
        F.max(restart).alias("restart"),
        F.sort_array(F.collect_list(F.struct("seq", "kind", said.alias("text")))).alias("events"))
    live = F.filter("events", lambda e: F.col("restart").isNull() | (F.struct(e["seq"], e["kind"]) >= F.struct(
        F.col("restart.seq"), F.col("restart.kind"))))
    # deltas that share the seq of an edit sort before it
    return folded.where("restart is null or restart.kind != 'delete'").select(
        "conv_id", "message_id", "place", F.coalesce("role.role", F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def render_conversations(messages: DataFrame, *, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists the spans (start, end; in characters of ``formatted``)
    whose tokens a model is trained to predict: the texts of ``loss_roles``.
    Messages with equal ``place`` are ordered by ``message_id``.
    """
    in_order = W.partitionBy("conv_id").orderBy("place", "message_id")
    before = in_order.rowsBetween(W.unboundedPreceding, -1)
    head = F.concat(F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", r"<\\n"), F.lit("\n"))
    pieces = messages.select("conv_id", "place", "message_id", head.alias("head"), escape(F.col("text")).alias("body"),
                             F.col("role").isin(*loss_roles).alias("learn"))
    length = F.length("head") + F.length("body") + len(END) + 1
    placed = pieces.withColumn("at", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head"))
    turns = F.sort_array(F.collect_list(F.struct(
        "at", F.concat("head", "body", F.lit(END + "\n")).alias("turn"), "learn", F.length("body").alias("size"))))
    return placed.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]),
                    lambda t: F.struct(t["at"].alias("start"), (t["at"] + t["size"]).alias("end"))).alias("loss_spans"))


def format_conversations(events: DataFrame, *, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Fold a log of events and render each conversation; an empty log gives no rows."""
    return render_conversations(fold_events(events), loss_roles=loss_roles)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition("\n")
        yield unescape(role.replace("<\\n", "\n")), unescape(text[:text.rindex(END)])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from their texts alone.

    ``turns_sha256`` covers role and text of each turn, each followed by a line
    feed; ``loss_sha256`` covers all texts under the loss spans.
    """

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(texts, spans):
        import pandas as pd

        rows = []
        for text, marks in zip(texts, spans):
            turns, loss, n, chars = hashlib.sha256(), hashlib.sha256(), 0, 0
            for role, said in parse_turns(text):
                turns.update(f"{role}\n{said}\n".encode())
                n += 1
            for mark in marks:
                learned = unescape(text[mark["start"]:mark["end"]])
                loss.update(learned.encode())
                chars += len(learned)
            rows.append((n, turns.hexdigest(), chars, loss.hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", read_back("formatted", "loss_spans").alias("read")).select("conv_id", "read.*")
