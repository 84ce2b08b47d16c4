"""Aggregates against brute-force Python versions on hand-built rows (made up for the tests)."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.operators import analytics, filters


def _games(spark, rows):
    return spark.createDataFrame(rows, "game_id bigint, team_id bigint, opponent_id bigint, is_home bigint, "
                                       "team_score bigint, opponent_score bigint, season bigint, seasontype bigint, "
                                       "week bigint, team_team_name string")


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    for values in ([3, 3, 3], [0, 1, 2, 45, 60, 60], list(rng.integers(0, 70, 400)), []):
        rows = [(i, 1, 2, 1, int(v), 0, 2020, 2, 1, "A") for i, v in enumerate(values)]
        df = _games(spark, rows) if rows else _games(spark, []).limit(0)
        got = analytics.score_histogram(df).collect()
        lo, hi = (min(values), max(values)) if values else (0, 1)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, edges = np.histogram(np.array(values, dtype=float), bins=15, range=(lo, hi))
        assert [r["count"] for r in got] == list(counts)
        assert np.allclose([r.bin_lower for r in got], edges[:-1]) and np.allclose([r.bin_upper for r in got], edges[1:])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4), st.integers(0, 40), st.integers(0, 40),
                          st.sampled_from([None, 2019, 2020]), st.sampled_from([None, 1, 2]),
                          st.sampled_from([None, 1, 2, 17])), min_size=0, max_size=25))
def test_default_filter_and_summary(spark, rows):
    data = [(i, t, o, i % 2, a, b, s, ty, w, (None if t == 4 else f"T{t}")) for i, (t, o, a, b, s, ty, w) in enumerate(rows)]
    games = filters.team_game_outcomes(_games(spark, data))
    kept = filters.filter_games(games).collect()
    # brute force of the cascade: each test applies unless its column has no value at that step
    step = data
    for idx in (6, 7, 8):
        if any(r[idx] is not None for r in step):
            step = [r for r in step if r[idx] is not None]
    assert sorted(r.game_id for r in kept) == sorted(r[0] for r in step)
    summary = {r.team_team_name: r for r in analytics.team_summary(filters.filter_games(games)).collect()}
    for name in {r[9] for r in step if r[9] is not None}:
        mine = [r for r in step if r[9] == name]
        s = summary[name]
        assert s.games == len(mine)
        assert abs(s.win_rate - np.mean([1.0 if r[4] > r[5] else 0.0 for r in mine])) < 1e-9
        assert abs(s.avg_point_diff - np.mean([r[4] - r[5] for r in mine])) < 1e-9
    assert set(summary) == {r[9] for r in step if r[9] is not None}


def test_home_away_always_two_rows(spark):
    df = filters.team_game_outcomes(_games(spark, [(1, 1, 2, 1, 10, 3, 2020, 2, 1, "A")]))
    got = {r.side: r.avg_points for r in analytics.home_away_scoring(df).collect()}
    assert got == {"home": 10.0, "away": None}


def test_rolling_form_window(spark):
    from pyspark.sql import functions as F
    rows = [(g, 1, 2, 1, s, 10, 2020, 2, g, "A") for g, s in enumerate([20, 5, 30, 10, 11, 40, 0], start=1)]
    df = _games(spark, rows).withColumn("date", F.timestamp_seconds(F.col("game_id") * 86400))
    got = analytics.rolling_form(df).orderBy("game_number").collect()
    diffs = [s - 10 for s in [20, 5, 30, 10, 11, 40, 0]]
    for i, r in enumerate(got):
        win = diffs[max(0, i - 4): i + 1]
        assert r.game_number == i + 1 and r.window_games == len(win)
        assert abs(r.last5_point_diff - np.mean(win)) < 1e-12 and r.last5_wins == sum(d > 0 for d in win)


def test_rolling_form_chunked_matches_single_chunk(spark, data_dir):
    from touchline.plans import layers

    games = layers.clean_scoreboard(spark, f"{data_dir}/sf0.001")
    whole = sorted(tuple(r) for r in analytics.rolling_form(games).collect())
    for chunk in (1, 3, 17):
        assert sorted(tuple(r) for r in analytics.rolling_form(games, chunk_rows=chunk).collect()) == whole
