"""Title chances against all possible endings of small seasons, and their laws on whole tables."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import title_odds
from touchline.plans import jobs, layers

GAMES = ("season long, league string, date int, game_id long, team_id long, opponent_id long, is_home long, outcome double, "
         "seasontype long, week long, within_league boolean")


def _by_every_ending(games, week):
    """Exact chances: every combination of winners of the open games, weighted by its probability."""
    ratings, wins, teams = defaultdict(lambda: 1500.0), defaultdict(float), set()
    for a, b, outcome, w in games:
        teams |= {a, b}
        if w <= week:
            gain = 20 * (outcome - 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400)))
            ratings[a] += gain
            ratings[b] -= gain
            wins[a] += outcome
            wins[b] += 1 - outcome
    left = [(a, b, 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400))) for a, b, _, w in games if w > week]
    odds, expected = defaultdict(float), defaultdict(float)
    for ending in product((True, False), repeat=len(left)):
        total, chance = dict.fromkeys(teams, 0.0) | wins, 1.0
        for (a, b, p), a_wins in zip(left, ending):
            total[a if a_wins else b] += 1
            chance *= p if a_wins else 1 - p
        first = [t for t in teams if total[t] == max(total.values())]
        for t in teams:
            odds[t] += chance * (t in first) / len(first)
            expected[t] += chance * total[t]
    return {t: (wins[t], sum(t in g[:2] for g in left), expected[t], odds[t]) for t in teams}


def test_odds_are_those_of_all_endings(spark):
    big = 2**60  # ids beyond the whole numbers of a double
    seasons = {
        2020: [(1, 2, 1.0, 1), (3, 4, 0.5, 1), (1, 3, 1.0, 2), (2, 4, 0.0, 3), (1, 4, 0.0, 10), (2, 1, 1.0, 11), (3, 2, 0.5, 11),
               (2, 3, 1.0, 12), (4, 3, 1.0, 12), (4, 3, 0.0, 13), (1, 2, 0.0, 14)],
        2021: [(big + 1, big + 2, 1.0, 10), (big + 2, big + 3, 1.0, 11), (big + 1, big + 3, 0.5, 12)],  # nothing played
        2022: [(1, 2, 1.0, 1), (3, 4, 1.0, 9)],  # nothing open, two teams level
    }
    rows = [(s, "A", w, i, a, b, 1, o, 2, w, True) for s, games in seasons.items() for i, (a, b, o, w) in enumerate(games)]
    ignored = [(2020, "A", 1, 90, 1, 9, 1, 1.0, 2, 1, False), (2020, "A", 1, 91, 1, 2, 1, 1.0, 3, 1, True),
               (2020, "A", 1, 92, 1, 2, 1, 1.0, 2, None, True), (2020, "A", 1, 93, 1, 2, 1, 1.0, None, 1, True)]
    table = spark.createDataFrame(rows + ignored, GAMES)
    found = defaultdict(dict)
    for r in title_odds.season_title_odds(table).collect():
        found[r.season][r.team_id] = (r.wins, r.open_games, r.expected_wins, r.title_odds)
    assert found.keys() == seasons.keys()
    for season, games in seasons.items():
        exact = _by_every_ending(games, 9)
        assert found[season].keys() == exact.keys()
        for team, (wins, left, expected, odds) in exact.items():
            assert found[season][team] == (wins, left, pytest.approx(expected), pytest.approx(odds, abs=0.02))
    assert title_odds.season_title_odds(table.limit(0)).isEmpty()


def test_chances_of_a_league_sum_to_one_whatever_open_games_ended(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    found = jobs.season_title_odds(spark, source)
    rows = found.collect()
    sums = defaultdict(float)
    for r in rows:
        sums[r.season, r.league] += r.title_odds
    assert rows and all(s == pytest.approx(1) for s in sums.values())
    other = layers.league_games(spark, source).withColumn("outcome", F.when(F.col("week") > 9, 0.5).otherwise(F.col("outcome")))
    assert set(title_odds.season_title_odds(other).collect()) == set(rows)


def test_games_drawn_together_each_have_one_winner():
    games = [(1, 2, 0.75), (1, 2, 0.75), (2, 3, 0.5), (3, 1, 1.0)]
    wins = title_odds.play_out(np.random.default_rng(1), games, 40_000)
    assert (sum(wins.values()) == len(games)).all()
    assert {t: w.mean() for t, w in wins.items()} == pytest.approx({1: 1.5, 2: 1.0, 3: 1.5}, abs=0.02)
    assert set(wins[1]) == {0, 1, 2}
