"""Aggregates over team-game rows: the dashboard views and season reports.

Each function takes rows (usually the output of ``filter_games``) and returns
a small result. Grouped means drop NULL keys first. All aggregates are
algebraic (counts, sums, means), so Spark combines them map-side before the
shuffle; a hot key such as the touring team costs one partial row per task,
not a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEAM = "team_team_name"
HIST_BINS = 15


def headline_kpis(rows: DataFrame) -> DataFrame:
    """Games, mean points for and against, and win rate; NULL where the column is absent."""
    def mean(name: str) -> Column:
        return F.avg(name) if name in rows.columns else F.lit(None).cast("double")

    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        mean("team_score").alias("avg_pts_for"),
        mean("opponent_score").alias("avg_pts_against"),
        mean("is_win").alias("win_rate"),
    )


def weekly_mean(rows: DataFrame, value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per non-NULL week, ascending week."""
    return (
        rows.where(F.col("week").isNotNull())
        .groupBy("week").agg(F.avg(value).alias(alias))
        .orderBy("week")
    )


def weekly_points_for(rows: DataFrame) -> DataFrame:
    return weekly_mean(rows, "team_score", "avg_points_for")


def weekly_points_allowed(rows: DataFrame) -> DataFrame:
    return weekly_mean(rows, "opponent_score", "avg_points_allowed")


def league_scoring_trend(rows: DataFrame) -> DataFrame:
    """Weekly mean points of the whole league (pass rows filtered without teams)."""
    return weekly_mean(rows, "team_score", "avg_points")


def score_histogram(rows: DataFrame, bins: int = HIST_BINS, value: str = "team_score") -> DataFrame:
    """Counts in ``bins`` equal-width bins between the least and greatest value.

    Bins are half-open except the last, which also holds the maximum; a
    constant column is widened by 0.5 on each side and no data uses 0 to 1.
    The bounds come from a one-row aggregate used as a scalar subquery;
    binning is a per-row expression and the count a tiny group-by, so nothing
    is collected and nothing is joined.
    """
    spark = rows.sparkSession
    vals = rows.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    mn, mx = F.min("x"), F.max("x")
    bounds = vals.agg(F.struct(
        F.when(mn.isNull(), F.lit(0.0)).when(mn == mx, mn - 0.5).otherwise(mn).alias("lo"),
        F.when(mx.isNull(), F.lit(1.0)).when(mn == mx, mx + 0.5).otherwise(mx).alias("hi"),
    )).scalar()
    n = F.lit(float(bins))
    lo, hi = F.col("_b.lo"), F.col("_b.hi")

    def edge(i: Column) -> Column:
        # edges as lo + i * (hi - lo) / n, the last edge exactly hi
        return F.when(i >= bins, hi).otherwise(lo + i * ((hi - lo) / n))

    idx0 = F.least(F.greatest(F.floor((F.col("x") - lo) * (n / (hi - lo))), F.lit(0)), F.lit(bins - 1)).cast("int")
    idx1 = F.when(F.col("x") < edge(idx0), idx0 - 1).otherwise(idx0)
    idx2 = F.when((F.col("x") >= edge(idx1 + 1)) & (idx1 != bins - 1), idx1 + 1).otherwise(idx1)
    counts = vals.withColumn("_b", bounds).select(idx2.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).withColumn("_b", bounds)
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("bin_lower"),
            edge(F.col("bin") + 1).alias("bin_upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def offense_vs_defense(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(TEAM).isNotNull()).groupBy(TEAM).agg(
        F.avg("team_score").alias("points_for"),
        F.avg("opponent_score").alias("points_allowed"),
    )


def home_away_scoring(rows: DataFrame) -> DataFrame:
    """Exactly two rows, home then away; a side without rows has a NULL mean."""
    a = rows.agg(
        F.avg(F.when(F.col("is_home") == 1, F.col("team_score"))).alias("home"),
        F.avg(F.when(F.col("is_home") == 0, F.col("team_score"))).alias("away"),
    )
    return a.select(F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home").alias("avg_points")),
        F.struct(F.lit("away").alias("side"), F.col("away").alias("avg_points")),
    )))


def team_rankings(rows: DataFrame) -> DataFrame:
    """Per team name: difference of mean points for and against, best first."""
    g = rows.where(F.col(TEAM).isNotNull()).groupBy(TEAM).agg(
        F.count("team_score").cast("bigint").alias("games"),
        F.avg("team_score").alias("avg_points"),
        F.avg("opponent_score").alias("avg_allowed"),
        F.avg("is_win").alias("win_rate"),
    )
    return g.withColumn("point_diff", F.col("avg_points") - F.col("avg_allowed")).orderBy(
        F.desc_nulls_last("point_diff"), F.asc(TEAM)
    )


def team_summary(rows: DataFrame) -> DataFrame:
    """Per team name: record and mean point difference, by win rate then difference."""
    g = rows.where(F.col(TEAM).isNotNull()).groupBy(TEAM).agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.avg("team_score").alias("avg_points_for"),
        F.avg("opponent_score").alias("avg_points_against"),
        F.avg("is_win").alias("win_rate"),
        F.avg("point_diff").alias("avg_point_diff"),
    )
    return g.orderBy(F.desc_nulls_last("win_rate"), F.desc_nulls_last("avg_point_diff"), F.asc(TEAM))


def team_weekly_profile(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("week").isNotNull())
        .groupBy("week").agg(
            F.count(F.lit(1)).cast("bigint").alias("games"),
            F.avg("team_score").alias("avg_points_for"),
            F.avg("opponent_score").alias("avg_points_against"),
        )
        .orderBy("week")
    )


def home_road_splits(rows: DataFrame) -> DataFrame:
    side = F.when(F.col("is_home") == 1, "home").when(F.col("is_home") == 0, "away")
    return (
        rows.where(F.col(TEAM).isNotNull())
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .groupBy(TEAM, "side").agg(
            F.count(F.lit(1)).cast("bigint").alias("games"),
            F.avg("team_score").alias("avg_points_for"),
            F.avg("opponent_score").alias("avg_points_against"),
            F.avg("is_win").alias("win_rate"),
        )
    )


def season_scoring_trend(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("season").isNotNull() & F.col("seasontype").isNotNull())
        .groupBy("season", "seasontype").agg(
            F.count(F.lit(1)).cast("bigint").alias("games"),
            F.avg("team_score").alias("avg_points"),
            F.avg(F.when(F.col("is_home") == 1, F.col("is_win"))).alias("home_win_rate"),
        )
        .orderBy("season", "seasontype")
    )


def season_counts(raw_seasons: DataFrame) -> DataFrame:
    """Rows per non-NULL season, most frequent first (input column ``season``)."""
    return (
        raw_seasons.where(F.col("season").isNotNull())
        .groupBy("season").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .orderBy(F.desc("rows"), F.asc("season"))
    )


def preview_rows(rows: DataFrame, n: int = 200, order: str = "_ord") -> DataFrame:
    """The first ``n`` rows in source order (a top-k, not a full sort)."""
    return rows.orderBy(order).limit(n).drop(order)


def season_standings(games: DataFrame) -> DataFrame:
    """Wins, losses, ties and points per season, season type and team id."""
    ts, os_ = F.col("team_score"), F.col("opponent_score")
    return (
        games.where(F.col("season").isNotNull() & F.col("seasontype").isNotNull())
        .groupBy("season", "seasontype", "team_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("games"),
            F.count_if(ts > os_).cast("bigint").alias("wins"),
            F.count_if(ts < os_).cast("bigint").alias("losses"),
            F.count_if(ts == os_).cast("bigint").alias("ties"),
            F.sum(ts).cast("bigint").alias("points_for"),
            F.sum(os_).cast("bigint").alias("points_against"),
        )
    )


def game_representatives(games: DataFrame) -> DataFrame:
    """One row per game: its home row, else its row with the least team id."""
    w = Window.partitionBy("game_id").orderBy(
        F.when(F.col("is_home") == 1, 0).otherwise(1), F.col("team_id")
    )
    return games.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def head_to_head(games: DataFrame) -> DataFrame:
    reps = game_representatives(games).where(F.col("team_id") != F.col("opponent_id"))
    low = F.least("team_id", "opponent_id")
    low_is_team = F.col("team_id") < F.col("opponent_id")
    low_pts = F.when(low_is_team, F.col("team_score")).otherwise(F.col("opponent_score"))
    high_pts = F.when(low_is_team, F.col("opponent_score")).otherwise(F.col("team_score"))
    return reps.select(
        low.alias("team_low"), F.greatest("team_id", "opponent_id").alias("team_high"),
        low_pts.alias("lp"), high_pts.alias("hp"),
    ).groupBy("team_low", "team_high").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if(F.col("lp") > F.col("hp")).cast("bigint").alias("team_low_wins"),
        F.count_if(F.col("hp") > F.col("lp")).cast("bigint").alias("team_high_wins"),
        F.count_if(F.col("lp") == F.col("hp")).cast("bigint").alias("ties"),
        F.sum("lp").cast("bigint").alias("team_low_points"),
        F.sum("hp").cast("bigint").alias("team_high_points"),
    )


def venue_scoring(games: DataFrame) -> DataFrame:
    """Per venue: distinct games, home/away mean points and home win rate.

    Points are added up per venue before any shuffle. The name is a grouping
    key until few rows are left: the greatest text of a group is found by
    sorting, which a large table does not fit in memory for.
    """
    home = F.col("is_home") == 1
    away = F.col("is_home") == 0
    located = games.where(F.col("venue_id").isNotNull())
    sums = ("hs", "hn", "as_", "an", "hw", "hwn")
    g = located.groupBy("venue_id", "venue_name_y").agg(
        F.sum(F.when(home, F.col("team_score"))).alias("hs"),
        F.count(F.when(home, F.col("team_score"))).alias("hn"),
        F.sum(F.when(away, F.col("team_score"))).alias("as_"),
        F.count(F.when(away, F.col("team_score"))).alias("an"),
        F.sum(F.when(home, F.col("is_win"))).alias("hw"),
        F.count(F.when(home, F.col("is_win"))).alias("hwn"),
    ).groupBy("venue_id").agg(F.max("venue_name_y").alias("venue_name_y"), *[F.sum(c).alias(c) for c in sums])
    held = located.select("venue_id", "game_id").distinct().groupBy("venue_id").agg(F.count(F.lit(1)).alias("games"))
    return g.join(held, "venue_id").select(
        "venue_id", "venue_name_y", "games",
        F.when(F.col("hn") > 0, F.col("hs") / F.col("hn")).alias("avg_home_points"),
        F.when(F.col("an") > 0, F.col("as_") / F.col("an")).alias("avg_away_points"),
        F.when(F.col("hwn") > 0, F.col("hw") / F.col("hwn")).alias("home_win_rate"),
    )


def strength_of_schedule(games: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mean overall win rate of the opponents each team faced.

    Games are first reduced to pairs of teams, and only those meet the rates.
    """
    from touchline.operators.enrich import sized_broadcast

    pairs = games.where(F.col("team_id") != F.col("opponent_id")).groupBy("team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("_games"), F.count_if(F.col("team_score") > F.col("opponent_score")).alias("_wins")
    )
    rates = pairs.groupBy(F.col("team_id").alias("_opp")).agg((F.sum("_wins") / F.sum("_games")).alias("_rate"))
    joined = pairs.join(sized_broadcast(rates, max_rows), F.col("opponent_id") == F.col("_opp"), "left")
    rated = F.sum(F.when(F.col("_rate").isNotNull(), F.col("_games")))
    return joined.groupBy("team_id").agg(
        F.sum("_games").alias("games"),
        (F.sum(F.col("_rate") * F.col("_games")) / rated).alias("opponent_win_rate"),
    )


ROLLING_CHUNK_ROWS = 1_000_000


def rolling_form(games: DataFrame, window_size: int = 5, chunk_rows: int = ROLLING_CHUNK_ROWS) -> DataFrame:
    """Per team-game: the team's form over its last ``window_size`` games by date.

    A team's history is ordered by (date, game_id). Rather than one window
    partition per team (one touring team holds a tenth of all rows), each
    history is cut into chunks of about ``chunk_rows`` rows:

    1. rows per (team, kick-off) are counted with a map-side-combined
       aggregate; a running sum over that small table gives every kick-off its
       starting game number, and whole kick-offs are grouped into chunks by
       that number;
    2. the ``window_size - 1`` rows before a chunk's first game are copied
       into it as a halo (they may come from several small chunks);
    3. each chunk is windowed with its halo, so a window partition holds at
       most ``chunk_rows`` rows plus one kick-off's games plus the halo.
    """
    back = window_size - 1
    diff = F.col("team_score") - F.col("opponent_score")
    rows = games.select("game_id", "team_id", "date", diff.alias("_d"))
    pieces = rows.groupBy("team_id", "date").agg(F.count(F.lit(1)).alias("_n"))
    w_team = Window.partitionBy("team_id").orderBy("date")
    pieces = pieces.withColumn(
        "_base", F.coalesce(F.sum("_n").over(w_team.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_chunk", F.floor(F.col("_base") / F.lit(chunk_rows)).cast("bigint"))
    bounds = pieces.groupBy("team_id", "_chunk").agg(
        F.min("_base").alias("_start"), F.max(F.col("_base") + F.col("_n")).alias("_end")
    )
    pieces = pieces.join(bounds.select("team_id", "_chunk", "_end"), ["team_id", "_chunk"])
    numbered = rows.join(pieces.select("team_id", "date", "_base", "_chunk", "_end"), ["team_id", "date"]).withColumn(
        "game_number",
        (F.col("_base") + F.row_number().over(Window.partitionBy("team_id", "date").orderBy("game_id"))).cast("bigint"),
    )
    own = numbered.select("game_id", "team_id", "_chunk", "game_number", "_d", F.lit(False).alias("_halo"))
    # A chunk needs the `back` game numbers just before its first game. They
    # are always among the last `back` rows of their own chunks, so both join
    # sides hold at most `back` rows per chunk.
    tails = numbered.where(F.col("game_number") > F.col("_end") - back).select("team_id", "game_number", "_d")
    wanted = bounds.select(
        "team_id", "_chunk", F.explode(F.sequence(F.col("_start") - back + 1, F.col("_start"))).alias("game_number")
    ).where(F.col("game_number") >= 1)
    halo = wanted.join(tails, ["team_id", "game_number"]).select(
        F.lit(None).cast("bigint").alias("game_id"), "team_id", "_chunk", "game_number", "_d", F.lit(True).alias("_halo"),
    )
    w = Window.partitionBy("team_id", "_chunk").orderBy("game_number").rowsBetween(-back, Window.currentRow)
    framed = own.unionByName(halo).select(
        "game_id", "team_id", "game_number", "_halo",
        F.count(F.lit(1)).over(w).cast("int").alias("window_games"),
        F.avg("_d").over(w).alias("last5_point_diff"),
        F.sum(F.when(F.col("_d") > 0, 1).otherwise(0)).over(w).cast("int").alias("last5_wins"),
    )
    return framed.where(~F.col("_halo")).drop("_halo")
