"""Chat logs rebuilt from their events and rendered in a template that can be read back.

A log holds one event per row: a message, a delta streamed into it, an edit, or a regeneration that
starts it anew. Events are numbered by message, each message's events are folded in sequence, and
every final message is rendered as a row of its own, so that no conversation has to fit in memory.
A conversation's text is its rows' text in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
MESSAGE = re.compile(rf"{re.escape(START)}(.*?)\n(.*){re.escape(END)}\n", re.DOTALL)
# The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages ``(conv_id, position, role, text)`` of ``events``.

    ``events`` has ``conv_id``, ``seq``, ``kind``, ``role``, ``text`` and ``message``. ``kind`` is
    ``message`` (also where null), ``delta``, ``edit`` or ``regenerate``; the latter three refer to
    the message numbered ``message``, from 1, or to the latest if that is null. A delta adds to a
    text, the others replace it. Null texts and roles count as empty. Events that tie in ``seq`` are
    ordered by role and text; a null ``seq`` comes first. Repeated rows are separate events. Deltas
    without a message before them form message 0.
    """
    opens = F.coalesce(F.col("kind"), F.lit("message")) == "message"
    order = Window.partitionBy("conv_id").orderBy("seq", "role", "text")
    numbered = events.select(
        "conv_id",
        F.when(~opens & F.col("message").isNotNull(), F.col("message").cast("long"))
        .otherwise(F.sum(opens.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("position"),
        F.struct(
            F.row_number().over(order).alias("at"), (F.coalesce("kind", F.lit("message")) == "delta").alias("adds"),
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("event"),
    )
    folded = numbered.groupBy("conv_id", "position").agg(F.sort_array(F.collect_list("event")).alias("events"))
    last_full = F.array_max(F.transform("events", lambda e, i: F.when(e["adds"], 0).otherwise(i)))
    return folded.select(
        "conv_id", "position", F.col("events")[0]["role"].alias("role"),
        F.array_join(F.slice(F.col("events.text"), last_full + 1, F.size("events")), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    r"""``(conv_id, position, formatted, loss_start, loss_end)`` for each of ``messages``.

    Inside texts and roles every ``<|`` gets a backslash between its two characters, and what looks
    like such an escape one more, so no text can end its turn or open another. A role's line breaks
    and backslashes are written ``\n`` and ``\\``. The characters of ``formatted`` from
    ``loss_start`` to before ``loss_end`` are the text to learn; other messages have none.
    """
    def escaped(c):
        return F.regexp_replace(c, r"<(\\*)\|", r"<$1\\|")

    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(START), escaped(role), F.lit("\n"))
    parts = messages.select(
        "conv_id", "position", (F.coalesce("role", F.lit("")) == LEARNED_ROLE).alias("learned"),
        head.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"))
    start = F.length("head")
    return parts.select(
        "conv_id", "position", F.concat("head", "body", F.lit(END + "\n")).alias("formatted"),
        start.alias("loss_start"), F.when(F.col("learned"), start + F.length("body")).otherwise(start).alias("loss_end"))


def _unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered message."""
    role, text = MESSAGE.fullmatch(formatted).groups()
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescaped(role)), _unescaped(text)


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """What the rendered rows of each conversation say when read back, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256`` the
    text under the loss mask. Rows stream through in order, one at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "formatted", "loss_start", "loss_end"]
        rows = (r for b in batches for r in zip(*(b[c].to_pylist() for c in names), strict=True))
        found = []
        for conv_id, group in groupby(rows, key=lambda r: r[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, formatted, start, end in group:
                role, text = parse(formatted)
                turns.update(f"{role}\n{text}\n".encode())
                learned = _unescaped(formatted[start:end])
                loss.update(learned.encode())
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(learned), chars + len(formatted)
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(found) == 10_000:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in found], kind) for k, kind in enumerate(kinds)],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (
        rendered.withColumn("conv_id", F.col("conv_id").cast("long"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                            "loss_sha256 string, formatted_chars long")
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations of a table ``turns(conv_id, turn, role, text)`` of whole messages."""
    events = turns.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text",
        F.lit(None).cast("long").alias("message"))
    return conversation_digests(render(fold_events(events)))
