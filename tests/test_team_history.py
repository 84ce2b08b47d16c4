"""Features before kick-off and Elo ratings against plain replays of the history."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left
from collections import defaultdict
from zoneinfo import ZoneInfo, available_timezones

import pytest

from touchline.operators import elo
from touchline.plans import jobs, layers


def _distance(a, b):
    if None in (*a, *b):
        return None
    (la, oa), (lb, ob) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def _features(rows):
    history = defaultdict(list)
    for r in sorted(rows, key=lambda x: (x.date, x.game_id)):
        history[r.team_id].append(r)
    zones, found = available_timezones(), {}
    for r in rows:
        before = history[r.team_id][: bisect_left(history[r.team_id], r.date, key=lambda x: x.date)]
        met, five, last = [x for x in before if x.opponent_id == r.opponent_id], before[-5:], before[-1] if before else None
        instant = r.date.replace(tzinfo=dt.timezone.utc)
        found[r.game_id, r.team_id] = (
            len(before),
            sum(x.team_score for x in five) / len(five) if five else None,
            sum(x.opponent_score for x in five) / len(five) if five else None,
            len(met), sum(x.team_score > x.opponent_score for x in met),
            (r.date - last.date).total_seconds() / 3600 if last else None,
            _distance((last.venue_lat, last.venue_lon), (r.venue_lat, r.venue_lon)) if last else None,
            instant.astimezone(ZoneInfo(r.timezone)).replace(tzinfo=None) if r.timezone in zones else None,
        )
    return found


GAMES = "season bigint, league string, date int, game_id bigint, team_id bigint, opponent_id bigint, is_home bigint, outcome double"


def _games(spark, source):
    games = layers.league_games(spark, source)
    return games, sorted(games.collect(), key=lambda g: (g.league, g.season, g.date, g.game_id))


def test_ratings_equal_a_plain_replay(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    _, rows = _games(spark, source)
    ratings, played = defaultdict(lambda: 1500.0), defaultdict(int)
    for g in rows:
        a, b = ((g.season, g.league, t) for t in (g.team_id, g.opponent_id))
        gain = 20 * (g.outcome - 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400)))
        ratings[a] += gain
        ratings[b] -= gain
        played[a] += 1
        played[b] += 1
    found = {(r.season, r.league, r.team_id): (r.rating, r.games) for r in jobs.elo_ratings_by_season(spark, source).collect()}
    assert found == {k: (pytest.approx(v), played[k]) for k, v in ratings.items()}
    groups = defaultdict(list)
    for (season, league, _), (rating, _) in found.items():
        groups[season, league].append(rating)
    assert all(sum(g) / len(g) == pytest.approx(1500) for g in groups.values())


def test_leagues_of_games(spark):
    games = [(1, 10, 20, 1), (1, 20, 10, 0), (2, 30, 10, 1), (3, 30, 40, 1), (4, 10, 10, 1), (5, 50, 20, 0), (5, 20, 50, 0)]
    table = spark.createDataFrame([(*g, 2020, g[0], 7, 7) for g in games],
                                  "game_id long, team_id long, opponent_id long, is_home long, season long, date long, team_score long, opponent_score long")
    leagues = spark.createDataFrame([(10, "A"), (20, "B"), (30, "EXHIBITION")], "team_id long, league string")
    found = {r.game_id: (r.league, r.team_id, r.outcome) for r in elo.with_leagues(table, leagues).collect()}
    assert found == {1: ("A", 10, 0.5), 2: ("A", 30, 0.5), 3: ("EXHIBITION", 30, 0.5), 5: ("B", 20, 0.5)}


def test_settings_are_judged_by_a_plain_replay(spark, data_dir):
    games, rows = _games(spark, f"{data_dir}/sf0.001")
    found = {(r.k, r.home_advantage, r.carry): r for r in elo.search_settings(games).collect()}
    assert len(found) == 27
    for k, advantage, carry in [(10, 0, 0.0), (20, 40, 0.5), (40, 80, 1.0)]:
        loss, league, season, ratings = 0.0, None, None, {}
        for g in rows:
            if g.league != league:
                league, season, ratings = g.league, None, defaultdict(lambda: 1500.0)
            if g.season != season:
                for team in ratings:
                    ratings[team] = 1500 + carry * (ratings[team] - 1500)
                season = g.season
            home = advantage if g.is_home == 1 else 0
            expected = 1 / (1 + 10 ** ((ratings[g.opponent_id] - ratings[g.team_id] - home) / 400))
            loss -= g.outcome * math.log(expected) + (1 - g.outcome) * math.log(1 - expected)
            gain = k * (g.outcome - expected)
            ratings[g.team_id] += gain
            ratings[g.opponent_id] -= gain
        r = found[k, advantage, carry]
        assert (r.games, r.log_loss) == (len(rows), pytest.approx(loss / len(rows)))
    assert [r.log_loss for r in found.values() if r.best] == [min(r.log_loss for r in found.values())]
