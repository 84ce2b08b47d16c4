"""The data layers of a refresh, composed from the source tables.

raw (text, with an ordering column) -> clean (typed, one row per key)
-> unified (fact joined to both dimension roles) -> outcomes (point_diff,
is_win).

The clean and unified layers are materialized once per source snapshot: the
first job that needs one writes it as Parquet below the checkpoint folder,
keyed by a fingerprint of the source files (paths, sizes, modification
times), and every later job reads it back. Changed sources get a new
fingerprint and so a fresh build, of only the layers made from them. A layer is written only after its contract check
passed, so a stored layer is always a valid one.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import clean, elo, enrich, filters, ingest
from touchline.operators.contracts import SCOREBOARD, TEAMS, VENUES, Contract
from touchline.session import checkpoint_root
from touchline.sources import files
from touchline.sources.tables import SOURCE_TABLES, read_archive, read_table, table_path

ORD = clean.ORD


# The source tables that each stored layer is made of; others are made of all.
LAYER_SOURCES = {
    "clean_scoreboard": ("scoreboard_raw", "scoreboard_feed"),
    "clean_teams": ("team_feed",),
    "clean_venues": ("venue_index", "venue_pages", "zone_lookups"),
    "raw_feed_games": ("scoreboard_feed",),
    "raw_teams": ("team_feed",),
    "raw_venues": ("venue_index", "venue_pages", "zone_lookups"),
    "sorted_scoreboard": ("scoreboard_raw", "scoreboard_feed"),
    "sorted_teams": ("team_feed",),
    "sorted_venues": ("venue_index", "venue_pages", "zone_lookups"),
    "rejects": ("scoreboard_feed", "team_feed", "venue_index", "venue_pages"),
    "filter_cells": ("scoreboard_raw", "scoreboard_feed"),
}


def source_fingerprint(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = tuple(SOURCE_TABLES)) -> str:
    parts = [source_dir.rstrip("/")]
    for t in tables:
        parts.append(f"{t}:{files.snapshot(spark, table_path(source_dir, t))}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:20]


def layer_path(spark: SparkSession, source_dir: str, name: str) -> str:
    version = source_fingerprint(spark, source_dir, LAYER_SOURCES.get(name, tuple(SOURCE_TABLES)))
    return f"{checkpoint_root(spark)}/touchline/layers/{version}/{name}"


def materialized(spark: SparkSession, source_dir: str, name: str, build, verify=None,
                 partition_by: str | None = None) -> DataFrame:
    """Read layer ``name`` for this source snapshot, building it first if needed.

    ``build`` returns the layer; ``verify`` (optional) is called with the
    staging folder after the staged write and raises to reject it, in which
    case the staging folder is removed and nothing is published. Publishing
    is a folder rename, so readers never see a partial layer.
    """
    path = layer_path(spark, source_dir, name)
    if not files.exists(spark, f"{path}/_SUCCESS"):
        staging = f"{path}.staging-{uuid.uuid4().hex}"
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(staging)
        try:
            if verify is not None:
                verify(staging)
        except Exception:
            files.delete_own(spark, staging)
            raise
        if files.exists(spark, path):
            # another run published this snapshot first; keep theirs
            files.delete_own(spark, staging)
        else:
            files.rename(spark, staging, path)
    return spark.read.parquet(path)


def _clean_layer(spark: SparkSession, source_dir: str, name: str, raw_fn, contract) -> DataFrame:
    """A clean layer whose contract check and row accounting ride along with
    its one write; the accounting is stored in the layer folder as
    ``_metrics.json`` (files starting with ``_`` are not data to Parquet)."""
    state = {}

    def build() -> DataFrame:
        df, state["nulls"], state["counts"] = clean.clean_table_accounted(
            raw_fn().select(*contract.columns, ORD), contract)
        return df

    def verify(staging: str) -> None:
        clean.raise_on_nulls(state["nulls"].get, contract)
        files.write_json_atomic(spark, f"{staging}/_metrics.json", clean.metrics_row(contract, state["counts"].get))
        files.write_text_atomic(spark, f"{staging}/_notes.txt", clean.renaming_note(contract.columns) + "\n")

    return materialized(spark, source_dir, name, build, verify=verify)


def clean_metrics_records(spark: SparkSession, source_dir: str) -> list[dict]:
    """The stored row accounting of the three cleaning runs."""
    clean_scoreboard(spark, source_dir)
    clean_teams(spark, source_dir)
    clean_venues(spark, source_dir)
    return [files.read_json(spark, f"{layer_path(spark, source_dir, n)}/_metrics.json")
            for n in ("clean_scoreboard", "clean_teams", "clean_venues")]


def feed_in_range(feed: DataFrame, seasons: tuple[int, int] | None = None,
                  seasontypes: tuple[int, ...] | None = None,
                  weeks: tuple[int, int] | None = None) -> DataFrame:
    """Restrict fetched scoreboard responses to requested seasons, types and weeks."""
    cond = F.lit(True)
    if seasons is not None:
        cond = cond & F.col("season").between(*seasons)
    if seasontypes is not None:
        cond = cond & F.col("seasontype").isin(*seasontypes)
    if weeks is not None:
        cond = cond & F.col("week").between(*weeks)
    return feed.where(cond)


def raw_feed_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team-game rows (text) of all usable scoreboard responses, parsed once and stored."""
    return materialized(spark, source_dir, "raw_feed_games", lambda: ingest.flatten_scoreboard(
        read_table(spark, source_dir, "scoreboard_feed")))


def feed_games(rows: DataFrame) -> DataFrame:
    """Flattened feed rows (text) with their ordering struct."""
    return rows.withColumn(
        ORD,
        F.struct(
            F.lit(1).alias("src"), F.lit(None).cast("string").alias("file"),
            F.col("response_id").alias("pos"), F.col("event_index").cast("bigint").alias("sub"),
            (F.lit(1) - F.col("is_home").cast("int")).alias("side"),
        ),
    )


def raw_scoreboard(spark: SparkSession, source_dir: str, feed: DataFrame | None = None) -> DataFrame:
    """Archive rows in file order, then feed rows by response, event, home first.

    Returns the twelve text columns plus ``_ord``.
    """
    archive = read_archive(spark, source_dir).select(
        *SCOREBOARD.columns,
        F.struct(
            F.lit(0).alias("src"), F.col("_file").alias("file"), F.col("_row").alias("pos"),
            F.lit(0).cast("bigint").alias("sub"), F.lit(0).alias("side"),
        ).alias(ORD),
    )
    rows = raw_feed_games(spark, source_dir) if feed is None else ingest.flatten_scoreboard(feed)
    return archive.unionByName(feed_games(rows).select(*SCOREBOARD.columns, ORD))


def raw_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team rows with ``response_id, team_index`` and ``_ord``."""
    t = materialized(spark, source_dir, "raw_teams", lambda: ingest.flatten_teams(
        read_table(spark, source_dir, "team_feed")))
    return t.withColumn(ORD, F.struct("response_id", "team_index"))


def raw_venues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Venue rows with ``response_id, item_index`` and ``_ord``."""
    v = materialized(spark, source_dir, "raw_venues", lambda: ingest.flatten_venues(
        read_table(spark, source_dir, "venue_index"),
        read_table(spark, source_dir, "venue_pages"),
        read_table(spark, source_dir, "zone_lookups"),
    ))
    return v.withColumn(ORD, F.struct("response_id", "item_index"))


def rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusable responses of every kind and unusable referenced venue pages, stored."""
    def build() -> DataFrame:
        feed, teams, index, pages = (
            read_table(spark, source_dir, t) for t in ("scoreboard_feed", "team_feed", "venue_index", "venue_pages")
        )
        return (
            ingest.response_rejects(feed, "scoreboard_feed")
            .unionByName(ingest.response_rejects(teams, "team_feed"))
            .unionByName(ingest.response_rejects(index, "venue_index"))
            .unionByName(ingest.venue_page_rejects(index, pages))
        )

    return materialized(spark, source_dir, "rejects", build)


def clean_scoreboard(spark: SparkSession, source_dir: str, keep_order: bool = False,
                     feed: DataFrame | None = None) -> DataFrame:
    """The clean scoreboard (``_ord`` kept on request); ``feed`` restricts the fetches."""
    def build() -> DataFrame:
        raw = raw_scoreboard(spark, source_dir, feed).select(*SCOREBOARD.columns, ORD)
        return clean.clean_table(raw, SCOREBOARD, keep_order=True)

    if feed is not None:
        df = build()
    else:
        df = _clean_layer(spark, source_dir, "clean_scoreboard", lambda: raw_scoreboard(spark, source_dir), SCOREBOARD)
    return df.select(*SCOREBOARD.columns, *([ORD] if keep_order else []))


def clean_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_layer(spark, source_dir, "clean_teams", lambda: raw_teams(spark, source_dir), TEAMS).select(*TEAMS.columns)


def clean_venues(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_layer(spark, source_dir, "clean_venues", lambda: raw_venues(spark, source_dir), VENUES).select(*VENUES.columns)


def sorted_out(spark: SparkSession, source_dir: str, contract: Contract) -> DataFrame:
    """The clean and the bad rows of a raw layer (see ``clean.sort_out``), stored in a folder for each fate."""
    raw = {"scoreboard": raw_scoreboard, "teams": raw_teams, "venues": raw_venues}[contract.table_name]
    df = materialized(spark, source_dir, f"sorted_{contract.table_name}", lambda: clean.sort_out(
        raw(spark, source_dir).select(*contract.columns, ORD), contract), partition_by="fate")
    return df if "fate" in df.columns else df.withColumn("fate", F.lit("clean"))  # an empty table has no partition folder


def team_leagues(spark: SparkSession, source_dir: str) -> DataFrame:
    """``team_id, league``: the league whose list gave the clean team its row."""
    teams = _clean_layer(spark, source_dir, "clean_teams", lambda: raw_teams(spark, source_dir), TEAMS)
    lists = read_table(spark, source_dir, "team_feed").select("response_id", "league")
    return teams.select("team_id", F.col(ORD)["response_id"].alias("response_id")).join(lists, "response_id").select("team_id", "league")


def league_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per game between two teams in a known season, with the league it belongs to."""
    return elo.with_leagues(clean_scoreboard(spark, source_dir), team_leagues(spark, source_dir))


def unified(spark: SparkSession, source_dir: str, keep_order: bool = False) -> DataFrame:
    """The unified table (``_ord`` kept on request)."""
    df = materialized(spark, source_dir, "unified", lambda: enrich.build_unified(
        enrich.by_season(clean_scoreboard(spark, source_dir, keep_order=True)),
        clean_teams(spark, source_dir),
        clean_venues(spark, source_dir),
    ), partition_by="season")
    if "season" not in df.columns:  # an empty table has no partition folder
        df = df.withColumn("season", F.lit(None).cast("bigint"))
    cols = [F.col(c).cast("bigint").alias(c) if c == "season" else F.col(c) for c in enrich.UNIFIED_COLUMNS]
    return df.select(*cols, *([ORD] if keep_order else []))


def filter_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combinations of season, season type and week that occur, a small stored table."""
    return materialized(spark, source_dir, "filter_cells", lambda: clean_scoreboard(spark, source_dir).select(
        "season", "seasontype", "week").distinct().coalesce(1))


def joined(spark: SparkSession, source_dir: str, keep_order: bool = False) -> DataFrame:
    """The rows of the unified table, joined from the clean layers as they are read, not stored."""
    return enrich.build_unified(
        clean_scoreboard(spark, source_dir, keep_order), clean_teams(spark, source_dir), clean_venues(spark, source_dir))


def outcomes(spark: SparkSession, source_dir: str, keep_order: bool = False, by_season: bool = False) -> DataFrame:
    """Unified rows with their outcomes, joined from the clean layers as they are read.

    A report needs few of the columns, so it joins only those and stores no
    wide table. With ``by_season`` the rows come from the stored unified layer,
    where a choice of seasons reads only their folders.
    """
    rows = (unified if by_season else joined)(spark, source_dir, keep_order)
    return filters.team_game_outcomes(rows)


def parsed_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed team-game rows typed as the scoreboard cleaner types them, rows
    with an unparseable required value dropped; keeps ``response_id`` and
    ``event_index`` (no dedupe, no archive rows)."""
    prepared = clean.blank_missing(raw_feed_games(spark, source_dir))
    return clean.parse_and_filter(prepared, SCOREBOARD)
