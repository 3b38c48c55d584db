"""The fantasy squad with the most points that an auction budget can buy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Players that a full squad has in each role.
SQUAD = {"G": 3, "D": 8, "M": 8, "A": 6}

SQUAD_SCHEMA = "name string, role string, team_id string, value int, player_id bigint, points double, total_points double"


def worth_considering(sheet: DataFrame, budget: int, squad: dict[str, int]) -> DataFrame:
    """Players of an auction sheet that the best squad may need.

    Of players with one role and price, only as many of the best can be in it as the role has places. So at most
    ``budget`` times the size of the squad remain, however long the sheet is.
    """
    places = F.create_map(*[F.lit(x) for pair in squad.items() for x in pair])[F.col("role")]
    points = F.coalesce(F.col("appearances") * F.col("fanta_grade"), F.lit(0.0)).cast("double")
    best_first = Window.partitionBy("role", "value").orderBy(F.desc("points"), "name", "team_id", "player_id")
    return (
        sheet.filter(F.col("value") <= budget)
        .select("name", "role", "team_id", F.col("value").cast("int").alias("value"), "player_id", points.alias("points"))
        .withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= max(squad.values())).filter(F.col("rank") <= places).drop("rank")
    )


def choose(prices: np.ndarray, points: np.ndarray, roles: np.ndarray, budget: int, squad: dict[str, int]) -> list[int]:
    """Positions of the players of the best squad, or none if the budget buys no full squad.

    ``best[b]`` is the most points that ``b`` credits buy with the roles filled so far. Within a role,
    ``most[k, b]`` is the same with ``k`` of its places filled, updated player by player; ``taken`` remembers where
    a player made it better, which leads back to the squad.
    """
    best = np.zeros(budget + 1)
    steps = []
    for role, places in squad.items():
        players = np.flatnonzero((roles == role) & (prices <= budget))
        most = np.full((places + 1, budget + 1), -np.inf)
        most[0] = best
        taken = np.zeros((len(players), places + 1, budget + 1), dtype=bool)
        for i, player in enumerate(players):
            price = prices[player]
            bought = most[:-1, :budget + 1 - price] + points[player]
            taken[i, 1:, price:] = bought > most[1:, price:]
            most[1:, price:] = np.maximum(bought, most[1:, price:])
        best = most[places]
        steps.append((players, places, taken))
    if best[budget] == -np.inf:
        return []
    chosen, left = [], budget
    for players, places, taken in reversed(steps):
        for i in range(len(players) - 1, -1, -1):
            if taken[i, places, left]:
                chosen.append(int(players[i]))
                places -= 1
                left -= prices[players[i]]
    return chosen


def auction_squad(sheet: DataFrame, budget: int = 250, squad: dict[str, int] | None = None) -> DataFrame:
    """One row per player of the squad with the greatest total of points; no row if none is affordable.

    The final choice runs in one task over the few players that :func:`worth_considering` leaves.
    """
    squad = squad or SQUAD

    def pick(players: pd.DataFrame) -> pd.DataFrame:
        rows = choose(players["value"].to_numpy(), players["points"].to_numpy(), players["role"].to_numpy(), budget, squad)
        chosen = players.iloc[rows].astype({"player_id": "Int64"})
        return chosen.assign(total_points=chosen["points"].sum())

    return worth_considering(sheet, budget, squad).groupBy().applyInPandas(pick, SQUAD_SCHEMA)
