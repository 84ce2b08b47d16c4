"""Components, margin ratings and the models against brute-force checks.

The small game lists are made up for the tests; the model tests use the sample tables.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from touchline.operators.analytics import game_representatives
from touchline.plans import layers, ratings


def _games(spark, rows):
    return spark.createDataFrame(rows, "game_id bigint, team_id bigint, opponent_id bigint, is_home bigint, "
                                       "team_score bigint, opponent_score bigint, season bigint, date timestamp")


def _pairs(games):
    out = []
    for g, t, o, h, a, b in games:
        out.append((g, t, o, h, a, b, 2020, None))
        out.append((g, o, t, 1 - h, b, a, 2020, None))
    return out


def test_components_match_bfs(spark):
    games = [(1, 1, 2, 1, 3, 1), (2, 2, 3, 1, 0, 0), (3, 7, 8, 1, 1, 2), (4, 9, 9, 1, 0, 0), (5, 3, 4, 1, 2, 2)]
    got = {r.team_id: (r.component_id, r.component_size) for r in ratings.team_components(_games(spark, _pairs(games))).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 7: (7, 2), 8: (7, 2), 9: (9, 1)}


def test_margin_ratings_match_least_squares(spark):
    rng = np.random.default_rng(3)
    games = []
    for g in range(60):
        t, o = rng.choice(6, 2, replace=False)
        games.append((g, int(t) + 1, int(o) + 1, 1, int(rng.integers(0, 40)), int(rng.integers(0, 40))))
    games += [(100, 20, 21, 1, 10, 3), (101, 21, 20, 1, 7, 7)]  # a second, separate component
    got = {r.team_id: r for r in ratings.simple_rating_system(_games(spark, _pairs(games))).collect()}
    for comp in ({1, 2, 3, 4, 5, 6}, {20, 21}):
        ids = sorted(comp)
        rows = [g for g in games if g[1] in comp]
        a = np.zeros((len(rows) + 1, len(ids)))
        y = np.zeros(len(rows) + 1)
        for i, (_, t, o, _, s1, s2) in enumerate(rows):
            a[i, ids.index(t)], a[i, ids.index(o)], y[i] = 1, -1, s1 - s2
        a[-1, :] = 1  # sum-zero constraint
        exact = np.linalg.lstsq(a, y, rcond=None)[0]
        for k, tid in enumerate(ids):
            assert abs(got[tid].rating - exact[k]) < 1e-6
            assert got[tid].games == sum(1 for g in rows if tid in (g[1], g[2]))


def clip(p: float) -> float:
    return min(max(p, 0.001), 0.999)


def test_win_model_beats_base_rate(spark, data_dir, tmp_folder):
    games = layers.clean_scoreboard(spark, f"{data_dir}/sf0.01")
    scored = ratings.win_probability_model(spark, games, tmp_folder)
    reps = game_representatives(games).where((F.col("team_id") != F.col("opponent_id")) & F.col("season").isNotNull())
    labels = reps.select("game_id", "season", F.when(F.col("team_score") > F.col("opponent_score"), 1.0).otherwise(0.0).alias("y"))
    base = labels.where("season <= 2021").agg(F.avg("y")).first()[0]
    joined = scored.join(labels, "game_id").collect()
    assert len(joined) == labels.where("season >= 2022").count()
    ll = np.mean([-(r.y * math.log(clip(r.p_win)) + (1 - r.y) * math.log(1 - clip(r.p_win))) for r in joined])
    ll0 = np.mean([-(r.y * math.log(clip(base)) + (1 - r.y) * math.log(1 - clip(base))) for r in joined])
    assert ll <= 0.98 * ll0


def test_score_projection_beats_league_mean(spark, data_dir, tmp_folder):
    games = layers.clean_scoreboard(spark, f"{data_dir}/sf0.01")
    proj = ratings.score_projection(spark, games, tmp_folder)
    rows = games.where((F.col("team_id") != F.col("opponent_id")) & F.col("season").isNotNull())
    mu = rows.where("season <= 2021").agg(F.avg("team_score")).first()[0]
    held = rows.where("season >= 2022").select("game_id", "team_id", "team_score")
    joined = proj.join(held, ["game_id", "team_id"]).collect()
    assert len(joined) == held.count() and joined
    mae = np.mean([abs(r.projected_points - r.team_score) for r in joined])
    mae0 = np.mean([abs(mu - r.team_score) for r in joined])
    assert mae < mae0


def test_long_chains_are_one_component_and_rated_exactly(spark):
    chain = [(g, g + 1, g + 2, 1, 10 + g % 7, 7) for g in range(230)]
    df = _games(spark, _pairs(chain))
    assert {(r.component_id, r.component_size) for r in ratings.team_components(df).collect()} == {(1, 231)}
    chain = chain[:12]
    got = {r.team_id: r.rating for r in ratings.simple_rating_system(_games(spark, _pairs(chain))).collect()}
    for _, t, o, _, a, b in chain:  # every margin of a chain can be met exactly
        assert abs(got[t] - got[o] - (a - b)) < 1e-6
    assert abs(sum(got.values())) < 1e-6


def test_a_large_connected_league_is_rated_exactly(spark):
    rng = np.random.default_rng(11)
    games = []
    for g in range(2000):
        t, o = rng.choice(300, 2, replace=False)
        games.append((g, int(t), int(o), 1, int(rng.integers(0, 40)), int(rng.integers(0, 40))))
    got = {r.team_id: r.rating for r in ratings.simple_rating_system(_games(spark, _pairs(games))).collect()}
    ids = sorted(got)
    a, y = np.zeros((len(games) + 1, len(ids))), np.zeros(len(games) + 1)
    for i, (_, t, o, _, s1, s2) in enumerate(games):
        a[i, ids.index(t)], a[i, ids.index(o)], y[i] = 1, -1, s1 - s2
    a[-1] = 1
    assert np.abs(np.linalg.lstsq(a, y, rcond=None)[0] - [got[i] for i in ids]).max() < 1e-6
