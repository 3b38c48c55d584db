"""Periods in which a player's price kept a steady level."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Series are split in Python workers; ship this module with the task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIE = 1e-6


def price_levels(snapshots: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Split every player's price history where the squared distances to the periods' means, plus ``penalty`` for each period, are least.

    Only the places of the cuts are found in Python; a series has one price for each load at most. Equally cheap
    splits give way to the one with the fewest periods.
    """
    by_time = F.sort_array(F.collect_list(F.struct("load_ts", F.col("price_current").alias("price"))))
    series = snapshots.groupBy("code_fpi").agg(by_time.alias("series"))

    def numbered(prices: pd.Series) -> pd.Series:
        return prices.map(lambda p: period_numbers(p, penalty))

    periods = F.pandas_udf(numbered, "array<int>")(F.col("series.price"))
    rows = series.withColumn("period", periods).select("code_fpi", F.explode(F.arrays_zip("series", "period")).alias("s"))
    found = rows.select("code_fpi", "s.period", "s.series.*").groupBy("code_fpi", "period").agg(
        F.min("load_ts").alias("first_load"),
        F.max("load_ts").alias("last_load"),
        F.count("*").alias("snapshots"),
        F.avg("price").alias("level"),
        (F.var_pop("price") * F.count("*") + F.lit(float(penalty))).alias("part"),
    )
    return found.withColumn("cost", F.sum("part").over(Window.partitionBy("code_fpi"))).drop("part")


def period_numbers(prices: np.ndarray, penalty: float) -> np.ndarray:
    """The number of the period, from 1, that each price of a series falls into.

    The cheapest split of every beginning of the series follows from those of shorter ones. A last cut is given up for
    good once cutting later is cheaper, which keeps the work near the length of the series.
    """
    n = len(prices)
    sums = np.r_[0.0, np.cumsum(prices)]
    squares = np.r_[0.0, np.cumsum(np.square(prices))]
    cost, periods, cut = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    open_cuts = np.zeros(1, int)
    for end in range(1, n + 1):
        length = end - open_cuts
        spread = ((squares[end] - squares[open_cuts]) * length - (sums[end] - sums[open_cuts]) ** 2) / length
        total = cost[open_cuts] + spread
        equal = np.flatnonzero(total <= total.min() + TIE / (n + 1))
        best = equal[np.argmin(periods[open_cuts[equal]])]
        cut[end] = open_cuts[best]
        cost[end], periods[end] = total[best] + penalty, periods[cut[end]] + 1
        open_cuts = np.r_[open_cuts[total <= cost[end] + TIE], end]
    numbers, end = np.empty(n, np.int32), n
    while end:
        numbers[cut[end] : end] = periods[end]
        end = cut[end]
    return numbers
