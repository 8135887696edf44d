"""Conversations from messages that quote each other.

Quote marks (``>``, also nested) give each line a level; the lines above a quote that only say who
wrote it are dropped. Paragraphs are normalised (lower case, single blanks, so line breaks do
not matter) and hashed, and so are their sentences, by which a quoted paragraph is looked up that
nobody wrote as a whole: one quoted in part, or with answers in between. Of the passages that a message quotes at the first level, those that the
fewest messages of the thread wrote tell most. The message replies to the earlier one that wrote
most of these; on a tie to the latest. Where even these have more than ``FEW_AUTHORS`` authors,
messages that quote the same passages are looked up together. Messages linked by replies form a
conversation, in which every message follows the one it replies to and carries only its own text.

A thread is the scope in which quotes are looked up, such as a mailing list. Null texts count as
empty. A message without a known quote starts a conversation, and so does one without a thread,
an id or a time; nobody replies to those. Rows that repeat a message id within a thread count
as one message sent at the earliest of their times, and get the same reply and conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.arrow import pieces
from tributary.llm.components import tree_roots
from tributary.llm.names import written

FEW_AUTHORS = 16
MARK = re.compile(r"^[ \t]*((?:>[ \t]?)+)")
SENTENCE_END = re.compile(r"(?<=[.!?…]) |(?<=[。！？])(?=.)")
INTRODUCTION = re.compile(r"^.{0,200}\b(?:wrote|writes|said|schrieb|escribió|a écrit) ?:\s*$", re.IGNORECASE)


def parse_message(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """Own text, and all paragraphs as (quote level, normalised text); level 0 is own text."""
    lines = []
    for line in (text or "").split("\n"):
        mark = MARK.match(line)
        lines.append((mark[1].count(">"), line[mark.end():]) if mark else (0, line))
    lines = [(level, line) for (level, line), (after, _) in zip(lines, [*lines[1:], (0, "")])
             if not (after > level and INTRODUCTION.match(line))]
    paragraphs: list[tuple[int, list[str]]] = []
    for level, line in [(0, "")] + lines:
        words = line.lower().split()
        if not words or not paragraphs or paragraphs[-1][0] != level:
            paragraphs.append((level, []))
        paragraphs[-1][1].extend(words)
    own = "\n".join(line for level, line in lines if level == 0).strip()
    return own, [(level, " ".join(words)) for level, words in paragraphs if words]


def with_sentences(paragraphs: list[tuple[int, str]]) -> list[dict]:
    """Paragraphs, each followed by its sentences where own or first-level text has several."""
    found = []
    for place, (level, passage) in enumerate(paragraphs):
        found.append({"level": level, "place": place, "part": False, "passage": passage})
        sentences = SENTENCE_END.split(passage) if level < 2 else []
        if len(sentences) > 1:
            found += [{"level": level, "place": place, "part": True, "passage": s} for s in sentences]
    return found


def _parsed(messages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("level", pa.int32()), ("place", pa.int32()), ("part", pa.bool_()), ("passage", pa.string())]))
        for piece in pieces(batches):
            own, passages = zip(*map(parse_message, piece.column("text").to_pylist()))
            passages = [with_sentences(p) for p in passages]
            yield pa.RecordBatch.from_arrays([piece.column("thread"), piece.column("message"), piece.column("sent"),
                                              pa.array(own, pa.string()), pa.array(passages, kind)],
                                             ["thread", "message", "sent", "own_text", "passages"])

    kinds = ", ".join(f"{c} {messages.schema[c].dataType.simpleString()}" for c in ("thread", "message", "sent"))
    parsed = messages.mapInArrow(
        run, f"{kinds}, own_text string, passages array<struct<level:int,place:int,part:boolean,passage:string>>")
    return parsed.withColumn("passages", F.transform("passages", lambda p: F.struct(
        p["level"].alias("level"), p["place"].alias("place"), p["part"].alias("part"), F.xxhash64(p["passage"], F.length(p["passage"])).alias("hash"))))


def _best_authors(quoted: DataFrame, wrote: DataFrame) -> DataFrame:
    """For each message the earlier one that wrote most of its quoted passages, and how many (``best``).

    What an author wrote of a set of passages is counted once for all messages that quote this set.
    They then find their best author as the greatest so far in the order of time.
    """
    sets = quoted.groupBy("thread", "message", "first_sent").agg(
        F.sort_array(F.collect_list(F.struct("hash", "times"))).alias("passages"))
    counts = sets.select("thread", "passages").distinct().select("thread", "passages", F.inline("passages")).join(
        wrote, ["thread", "hash"]).groupBy("thread", "passages", "sent", "message").agg(F.sum("times").alias("count"))
    given = counts.select("thread", "passages", F.col("sent").alias("at"), F.lit(1).alias("written"),
                          F.struct("count", F.struct("sent", "message").alias("author")).alias("found"))
    asked = sets.select("thread", "passages", F.col("first_sent").alias("at"), F.lit(0).alias("written"), "message")
    before = Window.partitionBy("thread", "passages").orderBy("at", "written").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return asked.unionByName(given, allowMissingColumns=True).withColumn("best", F.max("found").over(before)).where(
        "written = 0 and best is not null").select("thread", "message", "best")


def reply_conversations(messages: DataFrame, thread: str = "thread", message: str = "message", sent: str = "sent",
                        text: str = "text") -> DataFrame:
    """Per message: thread, message, sent, reply_to, conversation (its first message), n_quotes
    and own_text, in the order of conversations and times. ``sent`` orders a thread."""
    parsed = written(_parsed(messages.select(*(F.col(c).alias(n) for c, n in (
        (thread, "thread"), (message, "message"), (sent, "sent"), (text, "text"))))), "quotes")
    passages = parsed.select("thread", "message", "sent", F.explode("passages").alias("p")).select(
        "thread", "message", "sent", "p.*")
    wrote = passages.where("level = 0 and sent is not null and message is not null").groupBy(
        "thread", "hash", "message").agg(F.min("sent").alias("sent"))
    known = wrote.groupBy("thread", "hash").agg(F.count("*").alias("n_authors"), F.min("sent").alias("first_written"))
    first_sent = parsed.groupBy("thread", "message").agg(F.min("sent").alias("first_sent"))
    quoted = passages.where("level = 1").groupBy("thread", "message", "place", "part", "hash").agg(
        F.count("*").alias("times")).join(known, ["thread", "hash"]).join(first_sent, ["thread", "message"]).where(
        "first_written < first_sent").withColumn("whole", F.max(~F.col("part")).over(
            Window.partitionBy("thread", "message", "place"))).where("not (part and whole)")
    rarest = written(quoted.withColumn("least", F.min("n_authors").over(Window.partitionBy("thread", "message"))).where(
        "n_authors = least"), "quotes")
    author = F.struct("sent", F.col("by").alias("message")).alias("author")
    few = rarest.where(F.col("n_authors") <= FEW_AUTHORS).join(
        wrote.withColumnRenamed("message", "by"), ["thread", "hash"]).where("sent < first_sent").select(
        "thread", "message", "times", author)
    best = few.groupBy("thread", "message", "author").agg(F.sum("times").alias("count")).groupBy("thread", "message").agg(
        F.max(F.struct("count", "author")).alias("best"))
    replies = written(best.unionByName(_best_authors(rarest.where(F.col("n_authors") > FEW_AUTHORS), wrote)).select(
        "thread", "message", F.col("best.author.message").alias("reply_to")), "quotes")

    roots = tree_roots(replies.select(F.struct("thread", "message").alias("node"),
                                      F.struct("thread", F.col("reply_to").alias("message")).alias("up")))
    placed = replies.join(roots.select("node.*", F.col("root.message").alias("first")), ["thread", "message"])
    return parsed.join(placed, ["thread", "message"], "left").select(
        F.col("thread").alias(thread), F.col("message").alias(message), F.col("sent").alias(sent),
        "reply_to", F.coalesce("first", "message").alias("conversation"),
        F.size(F.filter("passages", lambda p: (p["level"] > 0) & ~p["part"])).alias("n_quotes"), "own_text").repartitionByRange(
        thread, "conversation", sent).sortWithinPartitions(thread, "conversation", sent)
