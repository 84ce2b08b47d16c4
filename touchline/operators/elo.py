"""Elo ratings by replaying games in order, league by league.

A replay is a fold: each game needs the ratings the one before it left. Games
of different leagues share no ratings, so each league (or season of one) is
folded by itself. Its games stream through one task in order; only the
ratings are held, so memory grows with the number of teams, not of games.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.analytics import game_representatives
from touchline.operators.enrich import fits_broadcast, sized_broadcast

START, UPDATE = 1500.0, 20.0
RESULT_ROWS = 10_000
EXHIBITION = "EXHIBITION"  # the list of teams that belong to no league
UPDATES, HOME_ADVANTAGES, CARRIES = (10, 20, 40), (0, 40, 80), (0.0, 0.5, 1.0)

GAME = ("season", "league", "date", "game_id", "team_id", "opponent_id", "is_home", "outcome")


def with_leagues(games: DataFrame, leagues: DataFrame) -> DataFrame:
    """One row per game of a known season and two teams: the columns of ``games`` and of ``GAME``.

    ``leagues`` has team_id and league. A game belongs to its row's team's
    league, to its opponent's if that is unknown or no league proper, and
    else to the exhibitions. ``within_league`` tells whether both teams are of
    one league. ``outcome`` is 1 for a win of team_id, 0.5 for a tie, else 0.
    """
    reps = game_representatives(games).where("season is not null and team_id <> opponent_id")
    small = fits_broadcast(leagues)
    for key, name in (("team_id", "_own"), ("opponent_id", "_other")):
        side = sized_broadcast(leagues.select(F.col("team_id").alias(f"{name}_id"), F.col("league").alias(name)), fits=small)
        reps = reps.join(side, reps[key] == side[f"{name}_id"], "left")
    proper = [F.nullif(name, F.lit(EXHIBITION)) for name in ("_own", "_other")]
    difference = F.signum((F.col("team_score") - F.col("opponent_score")).cast("double"))
    within = F.coalesce(F.col("_own") == F.col("_other"), F.lit(False))
    return reps.withColumns({
        "league": F.coalesce(*proper, F.lit(EXHIBITION)), "within_league": within, "outcome": (difference + 1) / 2,
    }).drop("_own_id", "_own", "_other_id", "_other")


def fold(
    games: DataFrame, groups: list[str], order: list[str], step: Callable[[], tuple], schema: str, columns: tuple[str, ...] = GAME,
) -> DataFrame:
    """Replay each group's games in ``order``.

    ``step`` makes a group's functions: one takes a game as a tuple of
    ``columns``, the other returns the group's result rows without the group columns.
    """

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = play = finish = None
        at = [columns.index(c) for c in groups]
        names = [c.split()[0] for c in schema.split(", ")]
        done: list = []  # small groups share a result frame
        for batch in batches:
            for game in batch.itertuples(index=False, name=None):
                own = tuple(game[i] for i in at)
                if own != group:
                    if group is not None:
                        done += [(*group, *row) for row in finish()]
                    if len(done) >= RESULT_ROWS:
                        yield pd.DataFrame(done, columns=names)
                        done = []
                    group, (play, finish) = own, step()
                play(game)
        if group is not None:
            yield pd.DataFrame(done + [(*group, *row) for row in finish()], columns=names)

    return games.select(*columns).repartition(*groups).sortWithinPartitions(*groups, *order).mapInPandas(replay, schema)


def records_by_season(games: DataFrame, update: float = UPDATE) -> DataFrame:
    """Every team's rating, games and wins (a tie is half a win) after its last game of each season and league.

    All start at 1500.
    """

    def season() -> tuple:
        ratings, played, wins = defaultdict(lambda: START), defaultdict(int), defaultdict(float)

        def play(game: tuple) -> None:
            _, _, _, _, a, b, _, outcome = game
            gain = update * (outcome - 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400)))
            ratings[a] += gain
            ratings[b] -= gain
            played[a] += 1
            played[b] += 1
            wins[a] += outcome
            wins[b] += 1 - outcome

        return play, lambda: [(team, rating, played[team], wins[team]) for team, rating in ratings.items()]

    return fold(games, ["season", "league"], ["date", "game_id"], season,
                "season bigint, league string, team_id bigint, rating double, games bigint, wins double")


def ratings_by_season(games: DataFrame, update: float = UPDATE) -> DataFrame:
    """Every team's rating after its last game of each season and league, and its games there."""
    return records_by_season(games, update).drop("wins")


def search_settings(
    games: DataFrame, updates: tuple[int, ...] = UPDATES, home_advantages: tuple[int, ...] = HOME_ADVANTAGES,
    carries: tuple[float, ...] = CARRIES,
) -> DataFrame:
    """How well each setting predicts the games: ``k, home_advantage, carry, games, log_loss, best``.

    A league's whole history is replayed under all settings at once. Before
    each later season every rating keeps the share ``carry`` of its distance from 1500.
    """
    settings = list(product(updates, home_advantages, carries))
    update, advantage, carry = np.array(settings, float).T

    def league() -> tuple:
        ratings: dict = defaultdict(lambda: np.full(len(settings), START))
        loss, state = np.zeros(len(settings)), {"season": None, "games": 0}

        def play(game: tuple) -> None:
            nonlocal loss
            season, _, _, _, a, b, is_home, outcome = game
            if season != state["season"]:
                for team in ratings:
                    ratings[team] = START + carry * (ratings[team] - START)
                state["season"] = season
            lead = ratings[a] - ratings[b] + (advantage if is_home == 1 else 0)
            expected = 1 / (1 + 10 ** (-lead / 400))
            loss = loss - outcome * np.log(expected) - (1 - outcome) * np.log(1 / (1 + 10 ** (lead / 400)))
            gain = update * (outcome - expected)
            ratings[a] = ratings[a] + gain
            ratings[b] = ratings[b] - gain
            state["games"] += 1

        return play, lambda: [(*setting, state["games"], float(total)) for setting, total in zip(settings, loss)]

    found = fold(games, ["league"], ["season", "date", "game_id"], league,
                 "league string, k int, home_advantage int, carry double, games bigint, loss double")
    total = found.groupBy("k", "home_advantage", "carry").agg(
        F.sum("games").alias("games"), (F.sum("loss") / F.sum("games")).alias("log_loss")
    )
    least = F.min("log_loss").over(Window.partitionBy())  # a row for each setting
    return total.withColumn("best", F.col("log_loss") == least)
