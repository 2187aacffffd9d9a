"""Link replies to the messages they quote and rebuild conversations without the quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.components import connected_components
from isobar.session import run_folder

MARKS = r"^\s*(?:>\s?)+"
IDS_PER_RANGE = 4096


def quoted_lines(text: Column) -> Column:
    """The lines of a text with their quote level and the text behind the marks."""
    marks = lambda line: F.regexp_extract(line, f"({MARKS})", 1)
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(marks(line), "[^>]", "")).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("text"),
        ),
    )


def own_text(lines: Column) -> Column:
    """What the author wrote: the unquoted lines, without blank ones at either end."""
    own = F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["text"])
    return F.regexp_replace(F.concat_ws("\n", own), r"^(?:\s*\n)+|\s+$", "")


def passage_keys(lines: Column, level: Column) -> Column:
    """Hashes of what a message says at one quote level, with their ``rank`` and size.

    From weak to strong: each line, each two lines in a row, all lines, and all lines with
    those quoted one level deeper. Lines count by their words; blank ones are left out.
    """
    own = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["words"])
    deeper = F.filter(lines, lambda x: (x["level"] == level) | (x["level"] == level + 1))
    deeper = F.transform(deeper, lambda x: F.struct((x["level"] - level).alias("level"), x["words"].alias("words")))
    key = lambda rank, size, *of: F.struct(F.lit(rank).alias("rank"), F.xxhash64(F.lit(rank), *of).alias("key"), size.cast("bigint").alias("size"))
    length = F.length(F.concat_ws("", own))
    following = lambda i: F.get(own, i + 1)
    none = F.filter(F.array(key(0, length)), lambda _: F.lit(False))
    return F.concat(
        F.transform(own, lambda w: key(1, F.length(w), w)),
        F.transform(F.slice(own, 1, F.greatest(F.size(own) - 1, F.lit(0))), lambda w, i: key(2, F.length(w) + F.length(following(i)), w, following(i))),
        F.when(F.size(own) > 2, F.array(key(3, length, own))).otherwise(none),
        F.when(F.size(deeper) > F.size(own), F.array(key(4, length, deeper))).otherwise(none),
    )


def latest_before(asks: DataFrame, facts: DataFrame) -> DataFrame:
    """For each row of ``asks`` (key, at, ...) the largest ``at`` of ``facts`` with its key below its own.

    Adds it as ``found`` and drops rows without one. Each key is cut into ranges of ``at``:
    a range looks inside itself first and else takes the last fact of an earlier range, so
    a key that a third of all rows share is worked on in many tasks.
    """
    part = F.floor(F.col("at") / IDS_PER_RANGE).alias("part")
    facts = facts.select("key", "at").distinct()
    tops = facts.groupBy("key", part).agg(F.max("at").alias("top"))
    ranges = tops.unionByName(asks.select("key", part).distinct().withColumn("top", F.lit(None).cast("bigint")))
    ranges = ranges.groupBy("key", "part").agg(F.max("top").alias("top"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.select("key", "part", F.last("top", ignorenulls=True).over(before).alias("earlier"))

    both = asks.withColumn("fact", F.lit(None).cast("bigint")).unionByName(facts.withColumn("fact", F.col("at")), allowMissingColumns=True)
    inside = Window.partitionBy("key", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    both = both.select("*", part).withColumn("near", F.last("fact", ignorenulls=True).over(inside)).where("fact IS NULL")
    found = both.join(earlier, ["key", "part"], "left").withColumn("found", F.coalesce("near", "earlier"))
    return found.where("found IS NOT NULL").drop("part", "near", "earlier", "fact")


def link_replies(messages: DataFrame) -> DataFrame:
    """``conversation_id, turn, message_id, parent_id, text`` from messages that quote others.

    ``messages`` has ``message_id``, a whole number that grows with the time of sending, and
    ``text`` with quoted lines behind one ``>`` per level. Lines are compared by a hash of
    their words, so wrapping blanks and case do not matter. What is quoted at one level is
    looked up whole, in pairs of lines and line by line, each time in the latest earlier
    message that wrote it. The parent comes from the lowest level that leads anywhere and the
    longest kind of passage that is known; among several it is the message with most quoted
    characters, the later one of equals.
    A conversation bears the id of its first message; ``text`` is without quotes.

    Messages that quote nothing known start a conversation, NULL and empty texts too. Rows
    without a ``message_id`` are left out; of repeated ids one row counts.
    """
    spark = messages.sparkSession
    folder = run_folder(spark, "quotes")
    messages = messages.where("message_id IS NOT NULL").select("message_id", "text").dropDuplicates(["message_id"])
    parsed = messages.select("message_id", quoted_lines(F.col("text")).alias("lines"))
    parsed.select("message_id", "lines", own_text(F.col("lines")).alias("text")).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")

    words = lambda text: F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    lines = F.transform("lines", lambda x: F.struct(x["level"].alias("level"), words(x["text"]).alias("words")))
    lines = parsed.select(F.col("message_id").alias("at"), F.filter(lines, lambda x: x["words"] != "").alias("lines"))
    levels = lines.select("at", "lines", F.explode(F.array_distinct(F.col("lines.level"))).alias("level"))
    keys = levels.select("at", "level", F.inline(passage_keys(F.col("lines"), F.col("level"))))
    linked = latest_before(keys.where("level > 0"), keys.where("level = 0"))
    votes = linked.groupBy("at", "level", "rank", "found").agg(F.sum("size").alias("size"))
    best = F.max_by("found", F.struct(-F.col("level"), F.col("rank"), F.col("size"), F.col("found")))
    parents = votes.groupBy(F.col("at").alias("message_id")).agg(best.alias("parent_id")).checkpoint()

    edges = parents.select(F.col("message_id").alias("src"), F.col("parent_id").alias("dst"))
    first = connected_components(spark, parsed.select(F.col("message_id").alias("id")), edges, f"{folder}/conversations")
    told = parsed.select("message_id", "text").join(parents, "message_id", "left")
    told = told.join(first.select(F.col("id").alias("message_id"), F.col("label").alias("conversation_id")), "message_id")
    turn = F.row_number().over(Window.partitionBy("conversation_id").orderBy("message_id"))
    return told.select("conversation_id", turn.alias("turn"), "message_id", "parent_id", "text")
