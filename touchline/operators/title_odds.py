"""Chances to finish a season first, from the standings part-way through it.

The rest of every season is played out many times. Each win is drawn with the
probability that the teams' Elo ratings give. Several tasks share the
play-outs of one league; each reads its open games as a stream, grouped by
pair of teams, and holds only the teams' wins.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.elo import START, fold, records_by_season

REGULAR_SEASON = 2
MID_SEASON = 9
PARTS, PLAYOUTS = 8, 2048  # 16,384 seasons put the standard error of a chance below 0.004
AT_ONCE = 128  # games drawn in one step

ROW = ("season", "league", "part", "is_pair", "a", "b", "games", "rating", "wins")


def play_out(draws: np.random.Generator, games: list[tuple], playouts: int) -> dict:
    """The wins that each team takes from ``games`` in every play-out.

    A game is (team, opponent, the team's chance to win). All are drawn at once.
    """
    chances = np.array([g[2] for g in games], np.float32)[:, None]
    won = (draws.random((len(games), playouts), np.float32) < chances).astype(np.float32)
    place = {team: i for i, team in enumerate(dict.fromkeys(t for g in games for t in g[:2]))}
    sign, away = np.zeros((len(place), len(games)), np.float32), np.zeros((len(place), 1), np.float32)
    for i, (a, b, _) in enumerate(games):  # the opponent wins what the team does not
        sign[place[a], i], sign[place[b], i] = 1, -1
        away[place[b]] += 1
    return dict(zip(place, sign @ won + away))


def season_title_odds(games: DataFrame, week: int = MID_SEASON, parts: int = PARTS, playouts: int = PLAYOUTS) -> DataFrame:
    """Each team's wins up to ``week``, open games, expected final wins and chance of the title.

    ``games`` is the result of ``elo.with_leagues``; regular-season games with
    a known week between two teams of one league count. Later games are open
    whatever their score. Ratings stay as they are after the played games. A
    title that k teams share counts 1/k for each. Reruns agree.
    """
    counted = games.where((F.col("seasontype") == REGULAR_SEASON) & F.col("within_league") & F.col("week").isNotNull())
    standings = records_by_season(counted.where(F.col("week") <= week)).select(
        "season", "league", F.lit(False).alias("is_pair"), F.col("team_id").alias("a"), F.col("team_id").alias("b"),
        F.lit(0).cast("bigint").alias("games"), "rating", "wins",
    )
    pairs = counted.where(F.col("week") > week).groupBy(
        "season", "league", F.least("team_id", "opponent_id").alias("a"), F.greatest("team_id", "opponent_id").alias("b")
    ).agg(F.count(F.lit(1)).alias("games")).select(
        "season", "league", F.lit(True).alias("is_pair"), "a", "b", "games", F.lit(0.0).alias("rating"), F.lit(0.0).alias("wins"),
    )
    rows = standings.unionByName(pairs).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def league() -> tuple:
        ratings, now, left, expected = defaultdict(lambda: START), defaultdict(float), defaultdict(int), defaultdict(float)
        totals: dict = defaultdict(lambda: np.zeros(playouts))
        draws: list = []
        waiting: list = []

        def draw() -> None:
            for team, wins in play_out(draws[0], waiting, playouts).items():
                totals[team] += wins
            waiting.clear()

        def play(row: tuple) -> None:
            season, league, part, is_pair, a, b, games, rating, wins = row
            if not is_pair:  # the standings come before the open games
                ratings[a], now[a] = rating, wins
                totals[a] += wins
                return
            if not draws:
                draws.append(np.random.default_rng(zlib.crc32(f"{season} {part} {league}".encode())))
            chance = 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400))
            for team, share in ((a, chance), (b, 1 - chance)):
                left[team] += games
                expected[team] += games * share
            for _ in range(games):
                waiting.append((a, b, chance))
                if len(waiting) == AT_ONCE:
                    draw()

        def finish() -> list:
            if waiting:
                draw()
            most, level = np.full(playouts, -1.0), np.zeros(playouts)
            for own in totals.values():
                level = np.where(own > most, 1, level + (own == most))
                most = np.maximum(most, own)
            return [
                (team, now[team], left[team], now[team] + expected[team], float(((own == most) / level).mean()))
                for team, own in totals.items()
            ]

        return play, finish

    played_out = fold(
        rows, ["season", "league", "part"], ["is_pair", "a", "b"], league,
        "season bigint, league string, part int, team_id bigint, wins double, open_games bigint, expected_wins double, title_odds double",
        ROW,
    )
    same = [F.max(c).alias(c) for c in ("wins", "open_games", "expected_wins")]  # every part has the same
    return played_out.groupBy("season", "league", "team_id").agg(*same, F.avg("title_odds").alias("title_odds"))
