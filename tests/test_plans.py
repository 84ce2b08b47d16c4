"""Physical-plan properties: dimension joins broadcast, scans pruned, no Python in hot paths."""

from __future__ import annotations

from touchline.operators import analytics, enrich
from touchline.operators.filters import GameFilter, filter_games
from touchline.plans import jobs, layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unified_broadcasts_checked_dimensions(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    u = enrich.build_unified(
        layers.clean_scoreboard(spark, src), layers.clean_teams(spark, src), layers.clean_venues(spark, src)
    )
    plan = _plan(u)
    assert plan.count("BroadcastHashJoin") >= 3
    fact_smj = [line for line in plan.splitlines()
                if "SortMergeJoin" in line and ("team_id" in line or "opponent_id" in line or "venue_id#" in line)]
    assert not fact_smj
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_games_are_shuffled_before_the_dimensions_widen_them(spark, data_dir, monkeypatch):
    src = f"{data_dir}/sf0.001"
    layers.unified(spark, src)  # stores the layers below it
    plans, stored = [], layers.materialized

    def planned(spark, source_dir, name, build, **how):
        if name == "unified":
            plans.append(build()._jdf.queryExecution().optimizedPlan().toString())
        return stored(spark, source_dir, name, build, **how)

    monkeypatch.setattr(layers, "materialized", planned)
    layers.unified(spark, src)
    assert plans[0].count("RepartitionByExpression") == 1
    assert plans[0].index("Join LeftOuter") < plans[0].index("RepartitionByExpression")  # the plan lists inputs last


def test_dimension_over_limit_is_not_broadcast(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    fact = layers.clean_scoreboard(spark, src)
    teams = layers.clean_teams(spark, src)
    joined = enrich.join_dimension(fact, teams, "team_id", "team_id", "team_", max_rows=1)
    logical = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in logical.lower()


def test_archive_scan_reads_only_needed_columns(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    counts = analytics.season_counts(
        layers.raw_scoreboard(spark, src).selectExpr("try_cast(season as bigint) as season")
    )
    plan = _plan(counts)
    scan = [line for line in plan.splitlines() if "scoreboard_raw" in line or "ReadSchema" in line]
    assert scan and all("team_score" not in line for line in scan)


def test_a_season_choice_prunes_partitions(spark, data_dir):
    plan = _plan(jobs.filtered(spark, f"{data_dir}/sf0.001", GameFilter(seasons=(2021, 2021))))
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "2021" in filters.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_filters_skip_absent_columns(spark):
    games = spark.createDataFrame([(2020, 1), (2021, 2)], "season bigint, week bigint")
    kept = filter_games(games, GameFilter(seasons=(2021, 2021), seasontypes=(2,), side="home", teams=("A",)))
    assert [tuple(r) for r in kept.collect()] == [(2021, 2)]


def test_a_new_scoreboard_response_leaves_team_and_venue_layers(spark, data_dir, tmp_folder):
    for table in layers.SOURCE_TABLES:
        layers.read_table(spark, f"{data_dir}/sf0.001", table).limit(5).write.parquet(f"{tmp_folder}/{table}.parquet")
    names = ("clean_teams", "clean_venues", "clean_scoreboard")
    before = {n: layers.layer_path(spark, tmp_folder, n) for n in names}
    layers.read_table(spark, tmp_folder, "scoreboard_feed").limit(1).write.mode("append").parquet(f"{tmp_folder}/scoreboard_feed.parquet")
    changed = {n for n in names if layers.layer_path(spark, tmp_folder, n) != before[n]}
    assert changed == {"clean_scoreboard"}


def test_reports_over_all_seasons_store_no_wide_table(spark, data_dir, monkeypatch):
    src, stored, names = f"{data_dir}/sf0.001", layers.materialized, []

    def noted(spark, source_dir, name, build, **how):
        names.append(name)
        return stored(spark, source_dir, name, build, **how)

    monkeypatch.setattr(layers, "materialized", noted)
    for report in (jobs.offense_vs_defense, jobs.approx_score_quantiles, jobs.two_team_comparison, jobs.venue_scoring):
        assert not report(spark, src).isEmpty()
    assert "clean_scoreboard" in names and "unified" not in names
