"""Conversations from messages that quote each other.

Replies repeat what they answer behind ``>`` marks, nested once more for each earlier reply.
Each message is parsed into passages with their quote levels. A passage is known by the hash
of its normalised text together with the passage that it answers, which tells apart equal
short texts in different conversations. Quoted passages are joined by that hash to the message
that first said them; parents give the threads, and the quotes are dropped from the texts.
Replies also cut what they quote: for these the passage alone, its paragraphs and its lines have
hashes too, which count where they point to one passage only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.session import cut_lineage

MARK = re.compile(r"^(?:[ \t]*>)+[ \t]?")
#: A line such as "On Monday Ana wrote:" above a quotation.
LEAD = re.compile(r"^[^>\n]{0,200}\b(wrote|schrieb|a écrit|escribió) ?:[ \t]*$")

PARAGRAPH = re.compile(r"\n\s*\n")


def passages(text: str | None) -> list[tuple[int, str]]:
    """Runs of lines of one quote level, as (level, text without marks), in order. Lines that
    only introduce a quotation, and blank passages, are left out."""
    found: list[tuple[int, list[str]]] = []
    lines = (text or "").split("\n")
    for k, line in enumerate(lines):
        mark = MARK.match(line)
        level = mark[0].count(">") if mark else 0
        if not level and LEAD.match(line) and k + 1 < len(lines) and MARK.match(lines[k + 1]):
            continue
        if not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(line[mark.end() :] if mark else line)
    return [(level, text) for level, own in found if (text := "\n".join(own).strip())]


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(text.lower().split())) - (1 << 63)


def _parts(passage: str) -> dict[int, int]:
    """The keys of a passage's lines (rank 0), of its paragraphs (1) and of itself (2). Lines and
    paragraphs without a letter or digit, such as rulers and dots for what was cut, have none."""
    parts: dict[int, int] = {}
    for rank, found in enumerate((passage.split("\n"), PARAGRAPH.split(passage))):
        parts |= {_key(part): rank for part in found if any(map(str.isalnum, part))}
    return parts | {_key(passage): 2}


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per message its own text and the keys of its passages of level 0 and 1 and of their parts.
    The key of rank 3, ``whole``, covers the passage and the one a level deeper that stands before it."""
    for batch in batches:
        texts, held = [], []
        for text in batch.column(2).to_pylist():
            found, last, rows = passages(text), {}, []
            for number, (level, passage) in enumerate(found):
                last = {k: v for k, v in last.items() if k > level}
                last[level] = _key(passage)
                if level <= 1:
                    whole = _key(f"{last[level]} {last.get(level + 1, 0)}")
                    rows += [{"level": level, "number": number, "part": part, "rank": rank, "whole": whole}
                             for part, rank in [*_parts(passage).items(), (whole, 3)]]
            texts.append("\n".join(passage for level, passage in found if level == 0))
            held.append(rows)
        kind = pa.list_(pa.struct([
            ("level", pa.int32()), ("number", pa.int32()), ("part", pa.int64()), ("rank", pa.int32()), ("whole", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(held, kind)], names=["id", "sent", "text", "parts"])


def _settled(rounds: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [r.where("not moving") for r in rounds])


def link_quotations(messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent_at", text_col: str = "text") -> DataFrame:
    """``(id_col, parent_id, thread_id, turn, text)`` for every message, ordered by thread and turn.

    ``parent_id`` is the latest earlier message that a message quotes, ``thread_id`` the message at
    the start of the chain and ``turn`` the number of messages before it in the chain; ``text``
    lacks the quotes. Messages that quote nothing known start a thread. Where several messages
    say and answer the same, the first of them is the parent. A quotation may lack what the original
    itself quoted, or hold only whole lines of it; words that stand in several different passages
    then tell nothing. Ids are integers and unique;
    rows that repeat an id count as one message, and rows without an id or time are left out.
    Empty and null texts are kept as empty texts.
    """
    own = messages.select(
        F.col(id_col).cast("long").alias("id"), F.col(sent_col).cast("double").alias("sent"), F.col(text_col).alias("text")).where(
        "id is not null and sent is not null").dropDuplicates(["id"])
    parsed = cut_lineage(own.mapInArrow(
        _parsed, "id long, sent double, text string, parts array<struct<level int, number int, part long, rank int, whole long>>"), "messages")
    rows = parsed.select("id", "sent", F.inline("parts"))
    said = rows.where("level = 0").groupBy("part").agg(
        F.min(F.struct("sent", "id")).alias("origin"), F.min("whole").alias("low"), F.max("whole").alias("high"),
        F.min("id").alias("first"), F.max("id").alias("last")).where("low = high or first = last").select("part", "origin")
    quoted = rows.where("level = 1").join(said, "part").where("origin.sent < sent")
    best = quoted.groupBy("id", "number").agg(F.max(F.struct("rank", "origin"))["origin"].alias("origin"))
    parents = best.groupBy("id").agg(F.max("origin")["id"].alias("parent"))

    # Each round doubles the way that unsettled messages look up the chain; those at its start stay as they are.
    rounds = [cut_lineage(parsed.select("id").join(parents, "id", "left").select(
        "id", "parent", F.coalesce("parent", "id").alias("top"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("turn"),
        F.col("parent").isNotNull().alias("moving")), "chains")]
    while not (moving := rounds[-1].where("moving")).isEmpty():
        above = _settled(rounds).union(moving).select(
            F.col("id").alias("top"), F.col("top").alias("higher"), F.col("turn").alias("more"), F.col("moving").alias("on"))
        rounds.append(cut_lineage(moving.join(above, "top").select(
            "id", "parent", F.col("higher").alias("top"), (F.col("turn") + F.col("more")).alias("turn"), F.col("on").alias("moving")), "chains"))
    chain = _settled(rounds).drop("moving")
    return parsed.select("id", "text").join(chain, "id").select(
        F.col("id").alias(id_col), F.col("parent").alias("parent_id"), F.col("top").alias("thread_id"), "turn", "text").orderBy(
        "thread_id", "turn", id_col)
