"""Star join of the team-game fact to its team and venue dimensions.

The fact table grows with every game ever played; the dimensions grow only
with the number of teams and venues. A dimension is broadcast only after its
row count has been checked against a limit (``touchline.broadcast.maxRows``);
beyond it the join falls back to a shuffled sort-merge join, where adaptive
execution splits the skewed keys (one touring team is on a tenth of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.contracts import SCOREBOARD_COLUMNS, TEAMS, VENUES

DEFAULT_BROADCAST_MAX_ROWS = 2_000_000

TEAM_ATTRS = tuple(c for c in TEAMS.columns if c != "team_id")
VENUE_ATTRS = tuple(c for c in VENUES.columns if c != "venue_id")

UNIFIED_COLUMNS = (
    *[("venue_name_x" if c == "venue_name" else c) for c in SCOREBOARD_COLUMNS],
    *[f"team_{c}" for c in TEAM_ATTRS],
    *[f"opp_{c}" for c in TEAM_ATTRS],
    "venue_name_y", *[c for c in VENUE_ATTRS if c != "venue_name"],
)


def broadcast_limit(spark) -> int:
    return int(spark.conf.get("touchline.broadcast.maxRows", str(DEFAULT_BROADCAST_MAX_ROWS)))


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``dim``'s counted row count is within the broadcast limit.

    The count is one small action over the (already deduplicated) dimension.
    """
    limit = broadcast_limit(dim.sparkSession) if max_rows is None else max_rows
    return dim.count() <= limit


def sized_broadcast(dim: DataFrame, max_rows: int | None = None, fits: bool | None = None) -> DataFrame:
    """``broadcast(dim)`` when its size is within the limit, else ``dim``."""
    ok = fits_broadcast(dim, max_rows) if fits is None else fits
    return F.broadcast(dim) if ok else dim


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   prefix: str = "", max_rows: int | None = None, fits: bool | None = None) -> DataFrame:
    """Left-join ``dim`` on ``fact_key = dim_key``; add its other columns, prefixed."""
    renamed = dim.toDF(*[f"{prefix}{c}" for c in dim.columns])
    key = f"{prefix}{dim_key}"
    side = sized_broadcast(renamed, max_rows, fits)
    return fact.join(side, fact[fact_key] == side[key], "left").drop(side[key])


def by_season(fact: DataFrame) -> DataFrame:
    """``fact`` arranged for a write partitioned by season.

    Each task gets a range of games, so it writes one or two season folders and
    a large season is split evenly. Do this before the dimensions are joined:
    a unified row is several times as wide as its game. Within a season, rows
    of one venue and team stand together, which keeps the files small.
    """
    return fact.repartitionByRange("season", "game_id").sortWithinPartitions("season", "venue_id", "team_id")


def build_unified(fact: DataFrame, teams: DataFrame, venues: DataFrame | None = None,
                  max_rows: int | None = None) -> DataFrame:
    """One wide row per fact row: 12 fact, 6 team, 6 opponent and 9 venue columns.

    The fact's ``venue_name`` becomes ``venue_name_x`` and the venue page's
    ``venue_name_y``. Extra fact columns (such as an ordering column) are kept
    at the end. A join whose key the fact lacks is left out and adds no columns,
    and so are venues when there is no table of them.
    """
    extra = [c for c in fact.columns if c not in SCOREBOARD_COLUMNS]
    f = fact.withColumnRenamed("venue_name", "venue_name_x")
    t = teams.select(*TEAMS.columns)
    small = fits_broadcast(t, max_rows)
    for key, prefix in (("team_id", "team_"), ("opponent_id", "opp_")):
        if key in f.columns:
            f = join_dimension(f, t, key, "team_id", prefix, max_rows, small)
    if venues is None or "venue_id" not in f.columns:
        return f.select(*[c for c in UNIFIED_COLUMNS if c in f.columns], *extra)
    v = venues.select(*VENUES.columns).withColumnRenamed("venue_name", "venue_name_y")
    v = sized_broadcast(v, max_rows)
    f = f.join(v, f["venue_id"] == v["venue_id"], "left").drop(v["venue_id"])
    return f.select(*[c for c in UNIFIED_COLUMNS if c in f.columns], *extra)


def match_rates(fact: DataFrame, teams: DataFrame, venues: DataFrame,
                max_rows: int | None = None) -> DataFrame:
    """Share of fact rows whose team, opponent and venue keys find a dimension row."""
    t_keys = teams.select(F.col("team_id").alias("_tk"), F.lit(True).alias("_t"))
    o_keys = teams.select(F.col("team_id").alias("_ok"), F.lit(True).alias("_o"))
    v_keys = venues.select(F.col("venue_id").alias("_vk"), F.lit(True).alias("_v"))
    small = fits_broadcast(t_keys, max_rows)
    f = fact.select("team_id", "opponent_id", "venue_id")
    f = f.join(sized_broadcast(t_keys, max_rows, small), F.col("team_id") == F.col("_tk"), "left")
    f = f.join(sized_broadcast(o_keys, max_rows, small), F.col("opponent_id") == F.col("_ok"), "left")
    f = f.join(sized_broadcast(v_keys, max_rows), F.col("venue_id") == F.col("_vk"), "left")
    agg = f.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("team_id").isNull()).alias("t_null"),
        F.count_if(F.col("_t").isNotNull()).alias("t_match"),
        F.count_if(F.col("opponent_id").isNull()).alias("o_null"),
        F.count_if(F.col("_o").isNotNull()).alias("o_match"),
        F.count_if(F.col("venue_id").isNull()).alias("v_null"),
        F.count_if(F.col("_v").isNotNull()).alias("v_match"),
    )

    def row(name: str, nulls: str, matched: str):
        denom = F.col("fact_rows") - F.col(nulls)
        return F.struct(
            F.lit(name).alias("join_name"),
            F.col("fact_rows").cast("bigint").alias("fact_rows"),
            F.col(nulls).cast("bigint").alias("key_nulls"),
            F.col(matched).cast("bigint").alias("matched"),
            F.when(denom > 0, F.col(matched) / denom).cast("double").alias("match_rate"),
        )

    return agg.select(F.inline(F.array(
        row("team", "t_null", "t_match"), row("opponent", "o_null", "o_match"), row("venue", "v_null", "v_match"),
    )))


def unmatched_keys(fact: DataFrame, teams: DataFrame, venues: DataFrame) -> DataFrame:
    """Team, opponent and venue ids of the fact that have no dimension row.

    Each role is pre-aggregated per id before the anti-join, so the join
    input is one row per distinct id rather than one per game.
    """
    def role(name: str, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
        per_id = fact.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_id")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
        keys = dim.select(F.col(dim_key).alias("key_id"))
        return per_id.join(keys, "key_id", "left_anti").select(
            F.lit(name).alias("role"), "key_id",
            F.col("rows").cast("bigint").alias("rows"), "first_season", "last_season",
        )

    return (
        role("team", "team_id", teams, "team_id")
        .unionByName(role("opponent", "opponent_id", teams, "team_id"))
        .unionByName(role("venue", "venue_id", venues, "venue_id"))
    )
