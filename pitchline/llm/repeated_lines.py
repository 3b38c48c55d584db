"""Drop lines that many documents repeat: menus, notices, boilerplate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1, keep: Sequence[str] = (), copies_count: bool = True) -> DataFrame:
    """Take out every line that at least ``min_docs`` documents hold.

    Without ``copies_count``, documents of equal text count as one, so a text does not lose its lines by being copied.

    Lines are compared without white space at their ends and with A-Z in lower case; shorter ones than
    ``min_length`` after that always stay. ``docs`` needs ``doc_id`` and ``text``; a null text is one empty line,
    other columns are ignored but for those named in ``keep``. Returns for each row ``doc_id``, ``text`` with the lines that
    stay, ``n_lines`` before, ``n_dropped`` and the columns to keep. Rows equal in doc_id and text count as one document and are cut alike.

    Only hashes, ids and positions of lines move between tasks until the texts are put together again. A line
    that a third of all documents share is counted before it is shuffled.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *keep)
    texts = texts.withColumn("version", F.xxhash64("text"))
    lines = F.split("text", "\n", -1)
    key = lower_ascii(F.btrim("line", F.lit(WHITE_SPACE)))
    placed = (
        texts.select("doc_id", "version", F.posexplode(lines).alias("place", "line"))
        .withColumn("key", key)
        .filter(F.char_length("key") >= min_length)
        .select("doc_id", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2"))
    )
    holder = ["doc_id", "version"] if copies_count else ["version"]
    common = (
        placed.groupBy("h1", "h2", *holder).agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("*").alias("docs")).filter(F.col("docs") >= min_docs)
    )
    dropped = placed.join(common, ["h1", "h2"], "left_semi").groupBy("doc_id", "version").agg(
        F.collect_set("place").alias("dropped")
    )
    x, y = texts.alias("x"), dropped.alias("y")
    same = F.col("x.doc_id").eqNullSafe(F.col("y.doc_id")) & (F.col("x.version") == F.col("y.version"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return (
        x.join(y, same, "left")
        .select("x.doc_id", "text", lines.alias("lines"), "dropped", *keep)
        .select(
            "doc_id",
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
            *keep,
        )
    )
