"""Bounded-error summaries checked against exact answers on the sample tables."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from touchline.operators import analytics, filters, sketches
from touchline.plans import layers


def test_quantile_ranks_within_tolerance(spark, data_dir):
    rows = filters.filter_games(layers.outcomes(spark, f"{data_dir}/sf0.01"))
    got = {r.week: r for r in sketches.score_quantiles(rows).collect()}
    groups: dict[int, list[int]] = {}
    for r in rows.select("week", "team_score").collect():
        groups.setdefault(r.week, []).append(r.team_score)
    assert set(got) == set(groups)
    for week, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[week].rows == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = got[week][col]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_counts_within_five_percent(spark, data_dir):
    games = layers.clean_scoreboard(spark, f"{data_dir}/sf0.01")
    got = {r.season: r for r in sketches.distinct_teams_and_venues(games).collect()}
    exact = games.where(F.col("season").isNotNull()).groupBy("season").agg(
        F.count("*").alias("rows"), F.countDistinct("team_id").alias("t"), F.countDistinct("venue_id").alias("v")
    ).collect()
    for r in exact:
        g = got[r.season]
        assert g.rows == r.rows
        assert abs(g.teams - r.t) <= 0.05 * r.t and abs(g.venues - r.v) <= 0.05 * max(r.v, 1)


def test_common_scorelines_inclusion(spark, data_dir):
    games = layers.clean_scoreboard(spark, f"{data_dir}/sf0.01")
    reps = analytics.game_representatives(games).collect()
    n = len(reps)
    counts = Counter((max(r.team_score, r.opponent_score), min(r.team_score, r.opponent_score)) for r in reps)
    got = {(r.high_score, r.low_score): r.games for r in sketches.common_scorelines(games).collect()}
    for line, c in counts.items():
        if c >= 0.01 * n:
            assert line in got
    for line, c in got.items():
        assert counts[line] >= 0.005 * n and abs(c - counts[line]) <= 0.001 * n
