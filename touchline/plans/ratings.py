"""Team strength: connected components, margin ratings and a win model.

* ``team_components``: groups of teams connected by games.
* ``simple_rating_system``: the least-squares margin ratings, solved over the
  pairs of teams that met.
* ``win_probability_model``: logistic regression (Spark ML) on features built
  only from games dated before each game: both sides' prior win rate, mean
  margin and games played. Prior statistics are computed per (team, kick-off
  time) first, so the cumulative window over a team's history has one row per
  distinct kick-off, however many games share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.analytics import game_representatives
from touchline.operators.components import connected_components
from touchline.operators.enrich import broadcast_limit, sized_broadcast
from touchline.plans import layers
from touchline.session import checkpoint_root, run_folder

def team_components(games: DataFrame) -> DataFrame:
    pairs = games.select(F.col("team_id").alias("a"), F.col("opponent_id").alias("b")).distinct()
    comp = connected_components(pairs).select(F.col("node").alias("team_id"), F.col("component").alias("component_id"))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comp.join(sizes, "component_id").select("team_id", "component_id", "component_size")


def team_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_components(layers.clean_scoreboard(spark, source_dir))


# ---------------------------------------------------------------- margin ratings

# The squared residual, relative to that of the start, at which the ratings
# are exact to well below 1e-6.
TOLERANCE = 1e-24


def _pair_table(games: DataFrame) -> DataFrame:
    """One row per ordered (team, opponent) that met, both ways round: games and margin sum."""
    reps = game_representatives(games).where(F.col("team_id") != F.col("opponent_id"))
    margin = F.col("team_score") - F.col("opponent_score")
    return reps.select(
        F.inline(F.array(
            F.struct(F.col("team_id").alias("a"), F.col("opponent_id").alias("b"), margin.alias("m")),
            F.struct(F.col("opponent_id").alias("a"), F.col("team_id").alias("b"), (-margin).alias("m")),
        ))
    ).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("m").alias("m"))


def simple_rating_system(games: DataFrame) -> DataFrame:
    """Least-squares margin ratings, sum-zero within each connected group of teams.

    Each team's games times its rating, less its opponents' ratings, make its
    margin sum. This system is solved for all groups at once by conjugate
    gradients scaled by the number of games. Each step joins the teams' values
    to the table of pairs that met, which does not grow with the number of
    games. Raises ArithmeticError if the steps stop getting nearer.
    """
    checkpoint_root(games.sparkSession)
    # Pairs and teams lie in the same partitions by team, so a step only moves the opponents' values.
    parts = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = _pair_table(games).repartition(parts, "a").checkpoint()
    # x: rating, r: what is left of the margin sum, p: direction of the next step
    state = pairs.groupBy("a").agg(F.sum("n").alias("n"), F.sum("m").cast("double").alias("r")).select(
        "a", "n", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("n")).alias("p")
    ).checkpoint()
    squares = F.sum(F.col("r") * F.col("r") / F.col("n"))
    teams, rest = state.agg(F.count(F.lit(1)), squares).first()
    start, steps = rest, 0
    fits = teams <= broadcast_limit(games.sparkSession)
    while rest and rest > TOLERANCE * start:
        if steps > 10 * teams + 100:
            raise ArithmeticError(f"the ratings have not settled after {steps} steps")
        opponents = sized_broadcast(state.select(F.col("a").alias("b"), "p"), fits=fits)
        of_opponents = pairs.join(opponents, "b").groupBy("a").agg(F.sum(F.col("n") * F.col("p")).alias("q"))
        moved = state.join(of_opponents, "a").withColumn("q", F.col("n") * F.col("p") - F.col("q")).checkpoint()
        step = rest / moved.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = moved.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * F.col("q")}).drop("q")
        before, rest, steps = rest, moved.agg(squares).first()[0], steps + 1
        state = moved.withColumn("p", F.col("r") / F.col("n") + rest / before * F.col("p"))
    groups = connected_components(pairs)
    rated = state.join(groups, state.a == groups.node)
    mean = rated.groupBy("component").agg(F.avg("x").alias("mean"))
    return rated.join(mean, "component").select(
        F.col("a").alias("team_id"), (F.col("x") - F.col("mean")).alias("rating"), F.col("n").alias("games")
    )


def simple_rating_system_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return simple_rating_system(layers.clean_scoreboard(spark, source_dir))


# ---------------------------------------------------------------- win probability

TRAIN_LAST_SEASON = 2021
RECENT_KICKOFFS = 10


def prior_form(games: DataFrame, kickoffs: int | None = None) -> DataFrame:
    """Per (team, kick-off): games, wins, margin, points for and against from
    strictly earlier games, those of the last ``kickoffs`` kick-offs if given."""
    diff = F.col("team_score") - F.col("opponent_score")
    per_time = games.groupBy("team_id", "date").agg(
        F.count(F.lit(1)).alias("g"),
        F.sum(F.when(diff > 0, 1).otherwise(0)).alias("w"),
        F.sum(diff).alias("d"),
        F.sum("team_score").alias("f"),
        F.sum("opponent_score").alias("a"),
    )
    w = Window.partitionBy("team_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding if kickoffs is None else -kickoffs, -1
    )
    return per_time.select(
        "team_id", "date",
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"p{c}") for c in ("g", "w", "d", "f", "a")],
    )


def _rate(wins: str, played: str):
    """Prior win rate with one pseudo-win and one pseudo-loss."""
    return (F.col(wins) + 1.0) / (F.col(played) + 2.0)


def _margin(diff: str, played: str):
    """Prior mean margin, shrunk towards zero for short histories."""
    return F.col(diff) / (F.col(played) + 1.0)


def game_features(games: DataFrame) -> DataFrame:
    reps = game_representatives(games).where(
        (F.col("team_id") != F.col("opponent_id")) & F.col("season").isNotNull()
    )
    form = prior_form(games)
    a = form.select(F.col("team_id").alias("_a"), F.col("date").alias("_ad"),
                    F.col("pg").alias("a_g"), F.col("pw").alias("a_w"), F.col("pd").alias("a_d"))
    b = form.select(F.col("team_id").alias("_b"), F.col("date").alias("_bd"),
                    F.col("pg").alias("b_g"), F.col("pw").alias("b_w"), F.col("pd").alias("b_d"))
    f = reps.join(a, (reps["team_id"] == a["_a"]) & (reps["date"] == a["_ad"]), "left") \
            .join(b, (reps["opponent_id"] == b["_b"]) & (reps["date"] == b["_bd"]), "left")
    return f.select(
        "game_id", "team_id", "season", "is_home",
        F.when(F.col("team_score") > F.col("opponent_score"), 1.0).otherwise(0.0).alias("label"),
        (_rate("a_w", "a_g") - _rate("b_w", "b_g")).alias("x_rate"),
        (_margin("a_d", "a_g") - _margin("b_d", "b_g")).alias("x_margin"),
        F.log1p(F.col("a_g")).alias("x_ag"), F.log1p(F.col("b_g")).alias("x_bg"),
        F.col("is_home").cast("double").alias("x_home"),
    )


def win_probability_model(spark: SparkSession, games: DataFrame, model_dir: str) -> DataFrame:
    """Train on seasons up to 2021, store the model, score 2022 and later."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = game_features(games).fillna(0.0, ["x_rate", "x_margin", "x_ag", "x_bg"])
    stored = f"{model_dir}/features"
    feats.write.mode("overwrite").parquet(stored)
    feats = spark.read.parquet(stored)
    assembler = VectorAssembler(inputCols=["x_rate", "x_margin", "x_ag", "x_bg", "x_home"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=100)
    model = Pipeline(stages=[assembler, lr]).fit(feats.where(F.col("season") <= TRAIN_LAST_SEASON))
    model.write().overwrite().save(f"{model_dir}/model")
    # score with the stored model: it carries no training summary, whose
    # session reference cannot be shipped to tasks once observations ran
    model = PipelineModel.load(f"{model_dir}/model")
    scored = model.transform(feats.where(F.col("season") > TRAIN_LAST_SEASON)).select(
        "game_id", "team_id", F.element_at(vector_to_array("probability"), 2).alias("p_win"),
    )
    scored.write.mode("overwrite").parquet(f"{model_dir}/scored")
    return spark.read.parquet(f"{model_dir}/scored")


def score_projection(spark: SparkSession, games: DataFrame, model_dir: str,
                     train_last_season: int = TRAIN_LAST_SEASON) -> DataFrame:
    """Projected points for each side of later seasons' games.

    Features come only from each side's last ten kick-offs before the game: its
    mean points scored, the opponent's mean points allowed (both shrunk
    towards the league mean for short histories) and the home flag. A linear
    model is fitted on seasons up to ``train_last_season`` and stored; every
    team-game row of later seasons is scored.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = games.where(F.col("season").isNotNull() & (F.col("team_id") != F.col("opponent_id")))
    league_mean = rows.where(F.col("season") <= train_last_season).agg(F.avg("team_score")).scalar()
    form = prior_form(games, RECENT_KICKOFFS)
    me = form.select(F.col("team_id").alias("_t"), F.col("date").alias("_td"),
                     F.col("pg").alias("t_g"), F.col("pf").alias("t_f"))
    opp = form.select(F.col("team_id").alias("_o"), F.col("date").alias("_od"),
                      F.col("pg").alias("o_g"), F.col("pa").alias("o_a"))
    f = (
        rows.join(me, (rows["team_id"] == me["_t"]) & (rows["date"] == me["_td"]), "left")
        .join(opp, (rows["opponent_id"] == opp["_o"]) & (rows["date"] == opp["_od"]), "left")
        .withColumn("mu", league_mean)
        .fillna(0, ["t_g", "t_f", "o_g", "o_a"])
    )
    prior = 3.0
    feats = f.select(
        "game_id", "team_id", "season", "is_home", F.col("team_score").cast("double").alias("label"),
        ((F.col("t_f") + prior * F.col("mu")) / (F.col("t_g") + prior)).alias("x_for"),
        ((F.col("o_a") + prior * F.col("mu")) / (F.col("o_g") + prior)).alias("x_against"),
        F.col("is_home").cast("double").alias("x_home"),
    )
    stored = f"{model_dir}/features"
    feats.write.mode("overwrite").parquet(stored)
    feats = spark.read.parquet(stored)
    assembler = VectorAssembler(inputCols=["x_for", "x_against", "x_home"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-4)
    Pipeline(stages=[assembler, lr]).fit(feats.where(F.col("season") <= train_last_season)) \
        .write().overwrite().save(f"{model_dir}/model")
    model = PipelineModel.load(f"{model_dir}/model")
    scored = model.transform(feats.where(F.col("season") > train_last_season)).select(
        "game_id", "team_id", "is_home", F.greatest(F.col("prediction"), F.lit(0.0)).alias("projected_points"),
    )
    scored.write.mode("overwrite").parquet(f"{model_dir}/projected")
    return spark.read.parquet(f"{model_dir}/projected")


def score_projection_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_projection(spark, layers.clean_scoreboard(spark, source_dir), run_folder(spark, "score_projection_model"))


def win_probability_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return win_probability_model(spark, layers.clean_scoreboard(spark, source_dir), run_folder(spark, "win_probability_model"))
