"""Bounded-error summaries for very large team-game tables.

Quantiles use Spark's Greenwald-Khanna based ``percentile_approx`` and distinct
counts its HyperLogLog++ ``approx_count_distinct``; both merge partial sketches
map-side, so a group of any size costs a fixed amount of memory per task.
Frequent scorelines are counted exactly: the number of distinct scorelines is
tiny, so an exact hash aggregate with map-side combining is both cheaper and
more accurate than a frequency sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.analytics import game_representatives

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def score_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of points per week.

    With ``accuracy`` a the returned value's rank is within n / a of the exact
    rank, well inside a one-percent rank tolerance.
    """
    q = F.percentile_approx("team_score", list(QUANTILES), accuracy)
    g = rows.where(F.col("week").isNotNull() & F.col("team_score").isNotNull()).groupBy("week").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q")
    )
    return g.select(
        "week", "rows",
        *[F.col("q")[i].cast("bigint").alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)],
    ).orderBy("week")


def distinct_teams_and_venues(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct team and venue ids per season (relative std. dev. ``rsd``)."""
    return games.where(F.col("season").isNotNull()).groupBy("season").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("team_id", rsd).cast("bigint").alias("teams"),
        F.approx_count_distinct("venue_id", rsd).cast("bigint").alias("venues"),
    ).orderBy("season")


def common_scorelines(games: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Scorelines (winner points, loser points) in at least ``min_share`` of games."""
    reps = game_representatives(games)
    lines = reps.select(
        F.greatest("team_score", "opponent_score").alias("high_score"),
        F.least("team_score", "opponent_score").alias("low_score"),
    )
    counts = lines.groupBy("high_score", "low_score").agg(F.count(F.lit(1)).cast("bigint").alias("games"))
    total = counts.agg(F.sum("games")).scalar()
    return (
        counts.where(F.col("games") >= total * F.lit(min_share))
        .select("high_score", "low_score", "games")
        .orderBy(F.desc("games"), "high_score", "low_score")
    )
