"""Double bookings and score changes against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchline.operators import audits
from touchline.plans import layers
from touchline.sources.tables import read_table

REACH = 3 * 3600


def _conflicts(rows):
    """``rows``: game_id, start in seconds, team_id, opponent_id, venue_id."""
    booked = {}
    for game, start, team, opponent, venue in rows:
        for key in {("team", team), ("team", opponent), ("venue", venue)}:
            if key[1] is not None:
                booked[*key, game] = min(start, booked.get((*key, game), start))
    per_key = defaultdict(list)
    for (role, key, game), start in booked.items():
        per_key[role, key].append((start, game))
    found = set()
    for key, games in per_key.items():
        for start, game in games:
            gaps = [(abs(s - start), g) for s, g in games if g != game and abs(s - start) < REACH]
            if gaps:
                found.add((*key, game, len(gaps), min(gaps)[1], min(gaps)[0] / 60))
    return found


def test_conflicts_of_crowded_schedules(spark):
    # made-up games: exact and near limits, equal starts, one team on both sides, no venue
    h = 3600
    rows = [
        (1, 0, 1, 2, 9), (1, 60, 2, 1, 9), (2, 3 * h, 1, 3, 9), (3, 3 * h - 1, 1, 4, None), (4, 3 * h - 1, 4, 4, None),
        (5, 28 * 24 * h - 1, 7, 8, 5), (6, 28 * 24 * h, 7, 6, 5), (7, 28 * 24 * h, 7, 5, 6), (8, 28 * 24 * h + h, 6, 7, 5),
        (9, 10**9, 7, 8, 5), (10, 10**9, 3, 2, 5), (11, 10**9, 1, 4, 5), (12, -h, 2, 3, 9),
    ]
    games = spark.createDataFrame(rows, "game_id long, s long, team_id long, opponent_id long, venue_id long").withColumn("date", F.timestamp_seconds("s"))
    for days in (0, 1, 28):
        assert {tuple(r) for r in audits.schedule_conflicts(games, days_at_once=days).collect()} == _conflicts(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_conflicts_of_the_scoreboard(spark, data_dir, scale):
    games = layers.clean_scoreboard(spark, f"{data_dir}/{scale}")
    rows = games.select("game_id", F.unix_micros("date") / 1_000_000, "team_id", "opponent_id", "venue_id").collect()
    found = audits.schedule_conflicts(games).collect()
    assert {tuple(r) for r in found} == _conflicts([tuple(r) for r in rows])


def test_bookings_are_not_joined_with_each_other(spark):
    games = spark.createDataFrame([], "game_id long, date timestamp, team_id long, opponent_id long, venue_id long")
    plan = audits.schedule_conflicts(games.repartition(2))._jdf.queryExecution().analyzed().toString()
    assert "Window" in plan and "Join" not in plan
