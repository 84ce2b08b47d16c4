"""Outcome columns and the dashboard's filter cascade.

The cascade is season range, then season types, then week range, then side,
then team names. Explicit choices become literal predicates, so on a stored
unified table partitioned by season they prune partitions and reach the
Parquet scan. A default range or set is exactly "the value is not NULL",
except when a column holds no value at that step, in which case the test is
skipped; that is looked up in the small table of combinations that occur.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def team_game_outcomes(unified: DataFrame) -> DataFrame:
    """Add ``point_diff`` (BIGINT) and ``is_win`` (INT, 1 only when point_diff > 0).

    Both are NULL when the table lacks a score column.
    """
    if not {"team_score", "opponent_score"} <= set(unified.columns):
        return unified.withColumns({"point_diff": F.lit(None).cast("bigint"), "is_win": F.lit(None).cast("int")})
    diff = F.col("team_score") - F.col("opponent_score")
    return unified.withColumns({
        "point_diff": diff.cast("bigint"),
        "is_win": F.when(diff > 0, 1).otherwise(0).cast("int"),
    })


# What the filters and the headline numbers can use beyond the required columns.
DASHBOARD_COLUMNS = ("season", "week", "team_team_name", "opponent_score", "team_score", "is_home")


@dataclass(frozen=True)
class GameFilter:
    """Dashboard selections; ``None`` means the default (everything non-NULL)."""

    seasons: tuple[int, int] | None = None
    seasontypes: tuple[int, ...] | None = None
    weeks: tuple[int, int] | None = None
    side: str = "all"
    teams: tuple[str, ...] | None = None

    def without_teams(self) -> "GameFilter":
        return GameFilter(self.seasons, self.seasontypes, self.weeks, self.side, None)


def _range_test(c: Column, bounds: tuple[int, int] | None) -> Column:
    return c.isNotNull() if bounds is None else c.between(bounds[0], bounds[1])


def _set_test(c: Column, values: tuple[int, ...] | None) -> Column:
    if values is None:
        return c.isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return c.isin(*values)


def filter_games(games: DataFrame, spec: GameFilter = GameFilter(), cells: DataFrame | None = None) -> DataFrame:
    """Apply the cascade; keeps every column of ``games``.

    ``cells`` (season, seasontype, week) may list the combinations that occur;
    without it they are read from ``games``. A test whose column is absent, or
    has no value among the rows that reach it, is skipped.
    """
    tests = {
        "season": _range_test(F.col("season"), spec.seasons),
        "seasontype": _set_test(F.col("seasontype"), spec.seasontypes),
        "week": _range_test(F.col("week"), spec.weeks),
    }
    reaching = games if cells is None else cells
    for name, test in tests.items():
        if name in games.columns and not reaching.where(F.col(name).isNotNull()).isEmpty():
            reaching, games = reaching.where(test), games.where(test)
    if spec.side not in ("all", "home", "away"):
        raise ValueError(f"side must be 'all', 'home' or 'away', not {spec.side!r}")
    if spec.side != "all" and "is_home" in games.columns:
        games = games.where(F.col("is_home") == (1 if spec.side == "home" else 0))
    if spec.teams is not None and "team_team_name" in games.columns:
        games = games.where(F.col("team_team_name").isin(*spec.teams))
    return games


def filter_options(games: DataFrame) -> DataFrame:
    """Choices per option, each narrowed by the earlier filters: ``option, value``.

    A column that the table lacks offers no choice and narrows nothing.
    """
    def known(*names: str) -> Column:
        return reduce(and_, [F.col(c).isNotNull() for c in names if c in games.columns], F.lit(True))

    def opt(name: str, col: str, where: Column | None = None) -> DataFrame:
        if col not in games.columns:
            return games.sparkSession.createDataFrame([], "option string, value string")
        src = games if where is None else games.where(where)
        return src.where(F.col(col).isNotNull()).select(
            F.lit(name).alias("option"), F.col(col).cast("string").alias("value")
        ).distinct()

    return (
        opt("season", "season")
        .unionByName(opt("seasontype", "seasontype", known("season")))
        .unionByName(opt("week", "week", known("season", "seasontype")))
        .unionByName(opt("team", "team_team_name"))
    )


def season_week_bounds(games: DataFrame) -> DataFrame:
    """Default slider bounds in one row."""
    both = F.col("season").isNotNull() & F.col("seasontype").isNotNull()
    return games.agg(
        F.min("season").alias("season_min"),
        F.max("season").alias("season_max"),
        F.min(F.when(both, F.col("week"))).alias("week_min"),
        F.max(F.when(both, F.col("week"))).alias("week_max"),
    )
