"""Rebuild conversations from messages that quote each other.

A quoted passage is a run of lines with the same number of leading ``>``.
People trim what they quote and answer in between, so a passage is looked for
as a whole, by paragraph and by line. The last message before the quote that
wrote such a piece itself is its original; a message replies to the original
of most of the text in its outermost quotes. Everything is DataFrame
expressions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import cut_lineage

QUOTE_MARKS = r"^(?:[ ]?>)+[ ]?"
#: An original that wrote less of a passage than this shares a greeting with it, not a conversation.
LEAST_SHARE = 0.25


def with_passages(messages: DataFrame) -> DataFrame:
    """Add ``runs``, the runs of lines at one quote level without their marks: (level, body)."""
    line = F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, QUOTE_MARKS, "").alias("body")))
    first = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: (i == 1) | (
        F.get("lines", i - 1)["level"] != F.get("lines", i - 2)["level"]))
    end = F.size("lines") + 1
    runs = F.transform("starts", lambda start, k: F.struct(
        F.get("lines", start - 1)["level"].alias("level"),
        F.array_join(F.slice("lines", start, F.coalesce(F.get("starts", k + 1), end) - start)["body"],
                     "\n").alias("body")))
    return (messages.withColumn("lines", line).withColumn("starts", first)
            .withColumn("runs", runs).drop("lines", "starts"))


def plain(body: Column) -> Column:
    """A text without its case and how its white space was broken up."""
    return F.trim(F.regexp_replace(F.lower(body), r"\s+", " "))


def pieces(parsed: DataFrame, scope: Sequence[str]) -> DataFrame:
    """The distinct pieces of each run: the run itself, its paragraphs and its lines.

    Result: the other columns of ``parsed``, run (its number), level, whole
    and size (characters of the run and of the piece) and print, a hash of
    the piece and the scope.
    """
    others = [c for c in parsed.columns if c not in ("runs", *scope)]
    body = F.col("r.body")
    parts = F.concat(F.array(body), F.split(body, r"\n\s*\n"), F.split(body, "\n"))
    return (parsed.select(*others, *scope, F.posexplode("runs").alias("run", "r"))
            .select(*others, *scope, "run", "r.level", F.length(plain(body)).alias("whole"),
                    F.explode(F.array_distinct(F.transform(parts, plain))).alias("piece"))
            .where("piece != ''")
            .select(*others, "run", "level", "whole", F.length("piece").alias("size"), F.substring(F.unhex(
                F.sha2(F.to_json(F.struct("piece", *scope)), 256)), 1, 16).alias("print")))


def with_originals(found: DataFrame) -> DataFrame:
    """The quoted pieces that an earlier message wrote, with the latest such message as ``original``.

    Each time slice looks through its own messages and takes over, for each
    piece, the latest message of all slices before. So a piece that a large
    part of the messages repeat is spread over as many tasks as there are
    slices.
    """
    wrote = F.when(F.col("level") == 0, F.col("at"))
    # a message's quotes come before its own text, so it is no original of itself
    so_far = Window.partitionBy("print", "slice").orderBy("at", F.col("level") == 0).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("print").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (found.groupBy("print", "slice").agg(F.max(wrote).alias("last"))
                 .select("print", "slice", F.max("last").over(before).alias("handed_on")).where("handed_on is not null"))
    return (found.withColumn("near", F.max(wrote).over(so_far)).where("level > 0")
            .join(handed_on, ["print", "slice"], "left")
            .withColumn("original", F.coalesce("near", "handed_on")).drop("near", "handed_on")
            .where("original is not null"))


def link_quotes(messages: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per message: where it stands in its conversation, and its text without quotes.

    ``messages`` has message_id, sent_at (any ordered type) and text; columns
    named in ``scope``, such as a mailing list, limit where originals are
    looked for. Result: message_id, reply_to (null if it quotes nothing that
    an earlier message wrote), conversation_id (the message that the chain
    of replies leads to), depth (replies between the two), n_quotes, n_linked
    (quoted passages, and those of which an original wrote at least a
    quarter) and text. Ordered by
    (conversation_id, depth, sent_at) each message follows what it answers.

    Messages are ordered by sent_at, null first, then message_id. Rows
    without a message_id are left out; rows that repeat one count as one
    message, the smallest by sent_at and text. Null and empty texts quote
    nothing. Other columns are ignored.
    """
    one = (messages.where("message_id is not null").groupBy("message_id")
           .agg(F.min(F.struct("sent_at", "text", *scope)).alias("m")).select("message_id", "m.*"))
    # each partition is a slice of time; the checkpoint keeps the slices as they are
    slices = one.repartitionByRange("sent_at", "message_id").withColumn("slice", F.spark_partition_id())
    parsed = cut_lineage(with_passages(slices).drop("text"))
    found = pieces(parsed.select("slice", F.struct("sent_at", "message_id").alias("at"), *scope, "runs"), scope)
    linked = (with_originals(found).withColumn("message_id", F.col("at.message_id"))
              .groupBy("message_id", "level", "run", "whole", "original").agg(F.sum("size").alias("size"))
              .where(F.col("size") >= LEAST_SHARE * F.col("whole"))
              .groupBy("message_id", "level", "original")
              .agg(F.sum("size").alias("size"), F.collect_set("run").alias("of"))
              .groupBy("message_id").agg(
                  F.size(F.array_distinct(F.flatten(F.collect_list("of")))).alias("n_linked"),
                  F.max(F.struct((-F.col("level")).alias("near"), "size", "original")).alias("best")))
    n_quotes = F.size(F.filter("runs", lambda r: (r["level"] > 0) & (plain(r["body"]) != "")))
    replies = cut_lineage(parsed.select("message_id", n_quotes.alias("n_quotes")).join(linked, "message_id", "left")
                          .select("message_id", F.col("best.original.message_id").alias("reply_to"),
                                  "n_quotes", F.coalesce("n_linked", F.lit(0)).alias("n_linked")))
    own = F.array_join(F.transform(F.filter("runs", lambda r: (r["level"] == 0) & (F.trim(r["body"]) != "")),
                                   lambda r: F.trim(r["body"])), "\n")
    return (replies.join(roots(replies), "message_id").join(
        parsed.select("message_id", "sent_at", own.alias("text")), "message_id")
        .select("message_id", "sent_at", "reply_to", "conversation_id", "depth", "n_quotes", "n_linked", "text"))


def roots(replies: DataFrame) -> DataFrame:
    """(message_id, conversation_id, depth) from (message_id, reply_to).

    Every round doubles how far each message sees up its chain of replies,
    so a chain of n takes about log n rounds, and messages that see the top
    take no part in further ones. Replies point to earlier messages only, so
    there are no circles.
    """
    tops = cut_lineage(replies.where("reply_to is null").select(
        "message_id", F.col("message_id").alias("up"), F.lit(0).cast("long").alias("depth")))
    done = tops.limit(0)
    climbing = cut_lineage(replies.where("reply_to is not null").select(
        "message_id", F.col("reply_to").alias("up"), F.lit(1).cast("long").alias("depth")))
    while climbing.limit(1).count():
        above = done.unionByName(climbing).select(
            F.col("message_id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        seen = cut_lineage(climbing.join(above, "up", "left"))
        done = done.unionByName(seen.where("further is null").select("message_id", "up", "depth"))
        climbing = seen.where("further is not null").select(
            "message_id", F.col("further").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
    return tops.unionByName(done).select("message_id", F.col("up").alias("conversation_id"), "depth")
