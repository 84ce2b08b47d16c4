"""Data-quality audits: malformed games, score corrections, name drift.

Each audit is one or two grouped aggregates keyed by the entity it reports
on (game, team-game, team name, venue); none needs a self-join of the fact.
Double bookings are found in windows over short stretches of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import parse_instant, parse_whole_number


def game_pair_anomalies(games: DataFrame) -> DataFrame:
    """Games whose clean rows are not exactly one mirrored home/away pair."""
    row = F.struct("team_id", "opponent_id", "team_score", "opponent_score", "is_home")
    g = games.groupBy("game_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("team_id") == F.col("opponent_id")).alias("selfs"),
        F.min(row).alias("a"),
        F.max(row).alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    mirrored = (
        (a["team_id"] == b["opponent_id"]) & (a["opponent_id"] == b["team_id"])
        & (a["team_score"] == b["opponent_score"]) & (a["opponent_score"] == b["team_score"])
        & (((a["is_home"] == 1) & (b["is_home"] == 0)) | ((a["is_home"] == 0) & (b["is_home"] == 1)))
    )
    anomaly = (
        F.when(F.col("rows") > 2, "extra_rows")
        .when(F.col("selfs") > 0, "self_match")
        .when(F.col("rows") == 1, "single_row")
        .when(~F.coalesce(mirrored, F.lit(False)), "mismatch")
    )
    return g.select("game_id", "rows", anomaly.alias("anomaly")).where(F.col("anomaly").isNotNull())


def conflicting_refetches(feed_rows: DataFrame) -> DataFrame:
    """Team-games reported with different scores in different fetches.

    ``feed_rows`` are parsed feed rows with ``response_id`` and ``event_index``.
    Versions are ordered by response, then event, then home row first (a team
    listed on both sides of one event has two rows there).
    """
    order = F.struct("response_id", "event_index", (F.lit(1) - F.col("is_home")).alias("side"))
    version = F.struct("response_id", "team_score", "opponent_score")
    g = feed_rows.groupBy("game_id", "team_id").agg(
        F.count_distinct("team_score", "opponent_score").cast("bigint").alias("versions"),
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
        F.min_by(version, order).alias("f"),
        F.max_by(version, order).alias("l"),
    )
    return g.where(F.col("versions") >= 2).select(
        "game_id", "team_id", "versions", "fetches",
        F.col("f.response_id").alias("first_response_id"),
        F.col("f.team_score").alias("first_team_score"),
        F.col("f.opponent_score").alias("first_opponent_score"),
        F.col("l.response_id").alias("last_response_id"),
        F.col("l.team_score").alias("last_team_score"),
        F.col("l.opponent_score").alias("last_opponent_score"),
    )


def team_name_collisions(teams: DataFrame, unified: DataFrame) -> DataFrame:
    """Display names held by two or more team ids, with their unified row counts."""
    shared = teams.where(F.col("team_name").isNotNull()).groupBy("team_name").agg(
        F.count_distinct("team_id").cast("bigint").alias("team_ids"),
        F.min("team_id").alias("min_team_id"),
        F.max("team_id").alias("max_team_id"),
    ).where(F.col("team_ids") >= 2)
    uses = unified.where(F.col("team_team_name").isNotNull()).groupBy(
        F.col("team_team_name").alias("team_name")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("unified_rows"))
    return shared.join(uses, "team_name", "left").select(
        "team_name", "team_ids", "min_team_id", "max_team_id",
        F.coalesce("unified_rows", F.lit(0)).cast("bigint").alias("unified_rows"),
    )


def venue_name_drift(unified: DataFrame) -> DataFrame:
    """Scoreboard venue names that differ from the venue page's name."""
    x, y = F.col("venue_name_x"), F.col("venue_name_y")
    return (
        unified.where(x.isNotNull() & y.isNotNull() & (x != y))
        .groupBy("venue_id", "venue_name_x", "venue_name_y").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )


def team_renames(raw_teams: DataFrame) -> DataFrame:
    """Team ids listed under two or more display names across fetches."""
    t = raw_teams.select(
        parse_whole_number(F.col("team_id")).alias("team_id"), "team_name", "response_id", "team_index"
    ).where(F.col("team_id").isNotNull() & F.col("team_name").isNotNull())
    order = F.struct("response_id", "team_index")
    version = F.struct("team_name", "response_id")
    g = t.groupBy("team_id").agg(
        F.count_distinct("team_name").cast("bigint").alias("names"),
        F.min_by(version, order).alias("f"),
        F.max_by(version, order).alias("l"),
    )
    return g.where(F.col("names") >= 2).select(
        "team_id", "names",
        F.col("f.team_name").alias("first_name"), F.col("f.response_id").alias("first_response_id"),
        F.col("l.team_name").alias("last_name"), F.col("l.response_id").alias("last_response_id"),
    )


def late_responses(feed_with_payload: DataFrame, min_lag_hours: float = 168.0) -> DataFrame:
    """Usable responses fetched more than ``min_lag_hours`` after their latest game."""
    dates = F.transform(F.col("_payload.events"), lambda e: parse_instant(e["date"]))
    last = F.array_max(F.filter(dates, lambda d: d.isNotNull()))
    r = feed_with_payload.where("_usable").select(
        "response_id", "league", "season", "seasontype", "week", "fetched_at",
        last.alias("last_event_date"),
    ).where(F.col("last_event_date").isNotNull())
    lag = (F.unix_micros("fetched_at") - F.unix_micros("last_event_date")) / F.lit(3_600_000_000.0)
    return r.withColumn("lag_hours", lag).where(F.col("lag_hours") > min_lag_hours)


def schedule_conflicts(games: DataFrame, hours: float = 3.0, days_at_once: int = 28) -> DataFrame:
    """Games that start less than ``hours`` after or before another one of the same team or venue.

    ``clashes`` counts those other games; of them, ``nearest_game_id`` starts
    closest in time. Games are compared within stretches of ``days_at_once``
    days, each with the games just outside it, so one team or venue with a long
    history is spread over many tasks. Windows over the starts find all that is
    asked, so games are dealt out once and no pairs of them are formed.
    """
    reach = int(hours * 3_600_000_000)  # microseconds, as all times below
    stretch = max(days_at_once * 86_400_000_000, reach)

    def uses(role: str, column: str):
        return F.struct(F.lit(role).alias("role"), F.col(column).alias("key_id"))

    booked = games.select("game_id", F.unix_micros("date").alias("start"), F.inline(F.array(
        uses("team", "team_id"), uses("team", "opponent_id"), uses("venue", "venue_id"),
    ))).where("key_id is not null").groupBy("role", "key_id", "game_id").agg(F.min("start").alias("start"))

    own, low, high = (F.floor((F.col("start") + d) / stretch) for d in (0, -reach, reach))
    spread = booked.withColumn("part", F.explode(F.array_distinct(F.array(own, low, high))))
    stretches = Window.partitionBy("role", "key_id", "part")
    by_start = stretches.orderBy("start")
    game, latest_first_id = F.struct("start", "game_id"), F.struct("start", (-F.col("game_id")).alias("id"))
    seen = spread.select(
        "*", F.count(F.lit(1)).over(by_start.rangeBetween(1 - reach, reach - 1)).alias("around"),
        F.min("game_id").over(by_start.rangeBetween(0, 0)).alias("first"),
        F.lead(game).over(stretches.orderBy("start", "game_id")).alias("next"),
        F.max(latest_first_id).over(by_start.rangeBetween(1 - reach, -1)).alias("before"),
        F.min(game).over(by_start.rangeBetween(1, reach - 1)).alias("after"),
    ).where((F.col("part") == own) & (F.col("around") > 1))

    def at(gap, game_id):
        return F.when(game_id.isNotNull(), F.struct(gap.alias("gap"), game_id.alias("id")))

    together = F.when(F.col("game_id") > F.col("first"), F.col("first")).when(F.col("next.start") == F.col("start"), F.col("next.game_id"))
    nearest = F.array_min(F.array_compact(F.array(
        at(F.lit(0).cast("bigint"), together), at(F.col("start") - F.col("before.start"), -F.col("before.id")),
        at(F.col("after.start") - F.col("start"), F.col("after.game_id")),
    )))
    return seen.withColumn("nearest", nearest).select(
        "role", "key_id", "game_id", (F.col("around") - 1).alias("clashes"),
        F.col("nearest.id").alias("nearest_game_id"), (F.col("nearest.gap") / 60_000_000).alias("gap_minutes"),
    )
