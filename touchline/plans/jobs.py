"""One entry point per report or table, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the six source tables as
``<name>.parquet``. Every function builds its result from those tables (or
from layers Spark derives from them) and returns a DataFrame; only the
cleaners' contract checks and dimension size checks run eagerly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import parse_whole_number, standard_name
from touchline.operators import analytics, audits, clean, elo, enrich, filters, ingest, pregame, quality, sketches, title_odds
from touchline.operators.contracts import SCOREBOARD, TEAMS, VENUES
from touchline.plans import layers
from touchline.sources.tables import SCHEMAS, read_table

DEFAULT_FILTER = filters.GameFilter()
METRIC_COLUMNS = ("table_name", "raw_rows", "raw_columns", "dropped_rows_missing_required_values",
                  "dropped_duplicate_rows", "clean_rows")


# ---------------------------------------------------------------- ingest

def ingest_scoreboard_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw team-game rows (text) flattened from usable scoreboard responses; unusable ones are set aside."""
    layers.rejects(spark, source_dir)
    return layers.raw_feed_games(spark, source_dir)


def ingest_team_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw team rows (text) from the first league of each usable team list; unusable ones are set aside."""
    layers.rejects(spark, source_dir)
    return layers.raw_teams(spark, source_dir).drop(layers.ORD)


def ingest_venue_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw venue rows resolved from venue lists and pages, with time zones; what does not resolve is set aside."""
    layers.rejects(spark, source_dir)
    return layers.raw_venues(spark, source_dir).drop(layers.ORD)


def venue_timezones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time-zone name per distinct venue coordinate pair (NULL on any failure)."""
    docs = ingest.venue_fields(ingest.resolve_venue_documents(
        read_table(spark, source_dir, "venue_index"), read_table(spark, source_dir, "venue_pages")
    ))
    return ingest.lookup_timezones(ingest.venue_coordinates(docs), read_table(spark, source_dir, "zone_lookups"))


def feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine: unusable responses and unusable referenced venue pages."""
    return layers.rejects(spark, source_dir)


def feed_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetches and usable fetches per league and requested season-week."""
    return ingest.feed_coverage(read_table(spark, source_dir, "scoreboard_feed"))


# ---------------------------------------------------------------- cleaning

def clean_scoreboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.clean_scoreboard(spark, source_dir)


def clean_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.clean_teams(spark, source_dir)


def clean_venues(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.clean_venues(spark, source_dir)


def clean_run_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, dropped and kept by each cleaner, as recorded when it wrote its layer."""
    records = layers.clean_metrics_records(spark, source_dir)
    return spark.createDataFrame(
        [tuple(r[c] for c in METRIC_COLUMNS) for r in records],
        "table_name string, raw_rows bigint, raw_columns int, dropped_rows_missing_required_values bigint, "
        "dropped_duplicate_rows bigint, clean_rows bigint",
    )


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw layer and contract column, the values that would stop its cleaner."""
    sb = clean.prepare(layers.raw_scoreboard(spark, source_dir).select(*SCOREBOARD.columns, layers.ORD), SCOREBOARD)
    tm = clean.prepare(layers.raw_teams(spark, source_dir).select(*TEAMS.columns, layers.ORD), TEAMS)
    vn = clean.prepare(layers.raw_venues(spark, source_dir).select(*VENUES.columns, layers.ORD), VENUES)
    return (
        clean.contract_checks(sb, SCOREBOARD)
        .unionByName(clean.contract_checks(tm, TEAMS))
        .unionByName(clean.contract_checks(vn, VENUES))
    )


def clean_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all three raw layers without stopping at bad values, and list every bad value.

    The clean rows and the bad ones are stored side by side (``layers.sorted_out``).
    """
    scoreboard, teams, venues = (layers.sorted_out(spark, source_dir, c) for c in (SCOREBOARD, TEAMS, VENUES))
    fetched = F.when(F.col(layers.ORD)["src"] == 1, F.col(layers.ORD)["pos"])  # archive rows come from no response
    listed = F.col(layers.ORD)["response_id"]
    return (
        clean.list_faults(scoreboard, SCOREBOARD, fetched)
        .unionByName(clean.list_faults(teams, TEAMS, listed))
        .unionByName(clean.list_faults(venues, VENUES, listed))
    )


def standardize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source column names mapped to their standard form, per table.

    Names come from each table's file schema as Spark reads it.
    """
    rows = []
    for table in SCHEMAS:
        names = spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet").columns
        rows += [(table, i + 1, n, standard_name(n)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "table_name string, position int, original_name string, standard_name string")


# ---------------------------------------------------------------- unified

def build_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.unified(spark, source_dir)


def unify_minimal(fact: DataFrame, teams: DataFrame, venues: DataFrame | None = None) -> DataFrame:
    """Join, judge and filter an export that may lack optional columns, warning of those it lacks."""
    games = filters.team_game_outcomes(enrich.build_unified(fact, teams, venues))
    clean.warn_of_absent(games, filters.DASHBOARD_COLUMNS, "team games")
    return filters.filter_games(games)


def unify_minimal_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team games with outcomes, made from an export of only the required columns."""
    export = layers.clean_scoreboard(spark, source_dir).select(*SCOREBOARD.required_columns)
    return unify_minimal(export, layers.clean_teams(spark, source_dir))


def validate_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validate_unified(layers.unified(spark, source_dir))


def join_match_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.match_rates(
        layers.clean_scoreboard(spark, source_dir), layers.clean_teams(spark, source_dir),
        layers.clean_venues(spark, source_dir),
    )


def unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.unmatched_keys(
        layers.clean_scoreboard(spark, source_dir), layers.clean_teams(spark, source_dir),
        layers.clean_venues(spark, source_dir),
    )


def team_game_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.outcomes(spark, source_dir)


# ---------------------------------------------------------------- dashboard

def filtered(spark: SparkSession, source_dir: str, spec: filters.GameFilter = DEFAULT_FILTER,
             keep_order: bool = False) -> DataFrame:
    games = layers.outcomes(spark, source_dir, keep_order, by_season=spec.seasons is not None)
    return filters.filter_games(games, spec, layers.filter_cells(spark, source_dir))


def filtered_team_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return filtered(spark, source_dir)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.filter_options(layers.outcomes(spark, source_dir))


def season_week_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.season_week_bounds(layers.outcomes(spark, source_dir))


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.headline_kpis(filtered(spark, source_dir))


def weekly_points_for(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weekly_points_for(filtered(spark, source_dir))


def weekly_points_allowed(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weekly_points_allowed(filtered(spark, source_dir))


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.score_histogram(filtered(spark, source_dir))


def offense_vs_defense(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.offense_vs_defense(filtered(spark, source_dir))


def home_away_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.home_away_scoring(filtered(spark, source_dir))


def team_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.team_rankings(filtered(spark, source_dir))


def league_scoring_trend(spark: SparkSession, source_dir: str,
                         spec: filters.GameFilter = DEFAULT_FILTER) -> DataFrame:
    return analytics.league_scoring_trend(filtered(spark, source_dir, spec.without_teams()))


def team_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.team_summary(filtered(spark, source_dir))


def season_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw team-game rows per season (archive and feed), before cleaning."""
    raw = clean.blank_missing(layers.raw_scoreboard(spark, source_dir).select("season"))
    return analytics.season_counts(raw.select(parse_whole_number(F.col("season")).alias("season")))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.preview_rows(filtered(spark, source_dir, keep_order=True))


def two_team_comparison(spark: SparkSession, source_dir: str, team_a: str | None = None,
                        team_b: str | None = None) -> DataFrame:
    """Records of two team names side by side (default: the first two names in code-point order)."""
    chosen = (team_a, team_b) if team_a is not None and team_b is not None else _first_names(spark, source_dir, 2)
    spec = filters.GameFilter(teams=chosen)
    return analytics.team_summary(filtered(spark, source_dir, spec))


def team_weekly_profile(spark: SparkSession, source_dir: str, team: str | None = None) -> DataFrame:
    """Weekly scoring of one team name (default: the first name in code-point order)."""
    chosen = (team,) if team is not None else _first_names(spark, source_dir, 1)
    return analytics.team_weekly_profile(filtered(spark, source_dir, filters.GameFilter(teams=chosen)))


def _first_names(spark: SparkSession, source_dir: str, k: int) -> tuple[str, ...]:
    """The first ``k`` team names with games, in code-point order."""
    names = layers.outcomes(spark, source_dir).where("team_team_name is not null").select("team_team_name").distinct()
    return tuple(row[0] for row in names.orderBy("team_team_name").limit(k).collect())


def home_road_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.home_road_splits(filtered(spark, source_dir))


def season_scoring_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.season_scoring_trend(filtered(spark, source_dir))


# ---------------------------------------------------------------- season reports

def season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.season_standings(layers.clean_scoreboard(spark, source_dir))


def head_to_head_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.head_to_head(layers.clean_scoreboard(spark, source_dir))


def venue_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.venue_scoring(layers.outcomes(spark, source_dir))


def rolling_team_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rolling_form(layers.clean_scoreboard(spark, source_dir))


def pregame_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return pregame.pregame_features(layers.unified(spark, source_dir))


def elo_ratings_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return elo.ratings_by_season(layers.league_games(spark, source_dir))


def elo_parameter_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return elo.search_settings(layers.league_games(spark, source_dir))


def season_title_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the standings after week 9, how likely is each team to finish first in its league?"""
    return title_odds.season_title_odds(layers.league_games(spark, source_dir))


def strength_of_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.strength_of_schedule(layers.clean_scoreboard(spark, source_dir))


# ---------------------------------------------------------------- audits

def game_pair_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.game_pair_anomalies(layers.clean_scoreboard(spark, source_dir))


def schedule_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games that book a team or a venue twice within three hours."""
    return audits.schedule_conflicts(layers.clean_scoreboard(spark, source_dir))


def conflicting_refetches(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.conflicting_refetches(layers.parsed_feed_rows(spark, source_dir))


def team_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.team_name_collisions(layers.clean_teams(spark, source_dir), layers.unified(spark, source_dir))


def venue_name_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.venue_name_drift(layers.unified(spark, source_dir))


def team_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.team_renames(ingest.flatten_teams(read_table(spark, source_dir, "team_feed")))


def late_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_responses(ingest.with_scoreboard_payload(read_table(spark, source_dir, "scoreboard_feed")))


# ---------------------------------------------------------------- sketches

def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.score_quantiles(filtered(spark, source_dir))


def approx_distinct_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.distinct_teams_and_venues(layers.clean_scoreboard(spark, source_dir))


def approx_common_scorelines(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.common_scorelines(layers.clean_scoreboard(spark, source_dir))
