"""Cut a corpus into shards of nearly equal size without parting equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.tables import saved

BLOCKS = 32_768
PARTS = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least size that ``shards`` runs of neighbouring groups can all keep to."""
    ends = list(accumulate(sizes, initial=0))

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(sizes)

    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where shards 1, 2, ... begin, so that the largest shard is as small as the groups' order allows.

    Of the cuts that keep to that size, each is the one nearest to an equal share of what is left.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = list(accumulate(sizes, initial=0))
    first = [len(sizes)]  # where the last 1, 2, ... shards can begin at the earliest
    for _ in range(shards - 1):
        first.append(bisect_left(ends, ends[first[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        low, high = max(at, first[left]), bisect_right(ends, ends[at] + capacity) - 1
        share = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = bisect_left(ends, share)
        near -= near > at and near < len(ends) and share - ends[near - 1] < ends[near] - share
        at = min(max(near, low), high)
        cuts.append(at)
    return cuts


def shard_by_size(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Give every document a shard and a slot in it.

    ``docs`` needs ``doc_id`` and ``text`` (null: no bytes); other columns are ignored. A document's ``size`` is its
    text's UTF-8 bytes plus ``overhead``. Equal texts always share a shard. Returns ``doc_id``, ``size``, ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (0, 1, ... within the shard) for each row; an empty table gives no rows.

    Texts are ordered by hash and fall into at most ``BLOCKS`` atomic blocks, whose sizes alone reach the driver;
    the capacity search runs on them. Slots are counted within small parts of blocks, so a text with a third of
    all rows is numbered by many tasks.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(BLOCKS)).alias("block"),
        ).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)))
    )
    parts = saved(sized.groupBy("block", "part").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    sizes = [0] * BLOCKS
    for block, size in parts.groupBy("block").agg(F.sum("size")).collect():
        sizes[block] = size
    shard = _shard(F.col("block"), minimax_cuts(sizes, shards))
    before = "coalesce(sum(rows) over (partition by shard order by block, part rows between unbounded preceding and 1 preceding), 0)"
    begins = parts.withColumn("shard", shard).select("block", "part", "shard", F.expr(before).alias("begin"))
    within = "row_number() over (partition by block, part order by doc_id, text_crc32, size) - 1"
    return (
        sized.withColumn("place", F.expr(within))
        .join(begins, ["block", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("place")).cast("long").alias("slot"))
    )


def _shard(block: Column, cuts: list[int]) -> Column:
    return reduce(Column.__add__, ((block >= cut).cast("int") for cut in cuts), F.lit(0))
