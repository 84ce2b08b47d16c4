"""Fetch new responses and append them to the source tables that a refresh reads.

Fetching goes in three steps: scoreboards, team lists and venue lists; the
venue pages that the lists name; the time zones of the places on the pages.
Answers come over HTTP, or from responses on record, which repeats a fetch
without a network.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import ingest
from touchline.session import checkpoint_root, run_folder
from touchline.sources import files
from touchline.sources.fetch import Transport, fetch_responses
from touchline.sources.tables import SCHEMAS, read_table, table_path

# What a request of each source table states.
PARAMETERS = {
    "scoreboard_feed": ("league", "season", "seasontype", "week"),
    "team_feed": ("league",),
    "venue_index": ("league",),
    "venue_pages": ("url",),
    "zone_lookups": ("latitude", "longitude"),
}
BY_LEAGUE = ("scoreboard_feed", "team_feed", "venue_index")

# Takes a table's name and requests (request_id and the parameters); adds http_status and body to them.
Ask = Callable[[str, DataFrame], DataFrame]


class FetchFailed(RuntimeError):
    """A response is missing or unusable and the caller asked for all."""


@dataclass(frozen=True)
class Service:
    """Addresses of four kinds of response; ``{league}`` is filled in. Venue pages have their own."""

    scoreboard: str
    teams: str
    venues: str
    zones: str


def over_http(service: Service, transport: Transport) -> Ask:
    """Ask ``service`` through ``transport``. Each call is made once: its result is stored before it is used."""
    links = {"scoreboard_feed": service.scoreboard, "team_feed": service.teams, "venue_index": service.venues}
    named = {
        "scoreboard_feed": {"dates": "season", "seasontype": "seasontype", "week": "week"},
        "zone_lookups": {"latitude": "latitude", "longitude": "longitude"},
    }

    def link(table: str) -> Column:
        if table in links:
            return F.replace(F.lit(links[table]), F.lit("{league}"), "league")
        return F.col("url") if table == "venue_pages" else F.lit(service.zones)

    def ask(table: str, requests: DataFrame) -> DataFrame:
        params = F.create_map(*[x for name, c in named.get(table, {}).items() for x in (F.lit(name), F.col(c).cast("string"))])
        calls = requests.select("request_id", link(table).alias("url"), params.cast("map<string,string>").alias("params"))
        return requests.join(fetch_responses(calls, transport).drop("error").checkpoint(), "request_id")

    return ask


def from_records(spark: SparkSession, source_dir: str) -> Ask:
    """Answer as on record in ``source_dir``: with the latest response to the same request, or none."""

    def ask(table: str, requests: DataFrame) -> DataFrame:
        recorded = read_table(spark, source_dir, table)
        latest = F.max_by(F.struct("http_status", "body"), F.struct(recorded.columns[0], "fetched_at"))
        answers = recorded.groupBy(*PARAMETERS[table]).agg(latest.alias("answer"))
        return requests.join(answers, list(PARAMETERS[table]), "left").select(*requests.columns, "answer.http_status", "answer.body")

    return ask


def number_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with request_id, counting from 1 in ``order``; no task sees more than its share.

    Row ids count up from a new start in each partition, which a small table of partition sizes turns into one count.
    """
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))  # a row for each partition
    inside = F.col("_at") - F.shiftleft(part, 33)
    return placed.join(F.broadcast(starts), part == F.col("part")).select(*rows.columns, (F.col("start") + inside + 1).alias("request_id"))


def _known(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    if files.exists(spark, table_path(source_dir, table)):
        return read_table(spark, source_dir, table)
    return spark.createDataFrame([], SCHEMAS[table])


def _usable() -> Column:
    return F.coalesce(ingest.usable(F.col("http_status"), ingest.parse_body(F.col("body"))), F.lit(False))


def append_responses(
    spark: SparkSession, source_dir: str, table: str, requests: DataFrame, ask: Ask, on_error: str = "skip"
) -> None:
    """Fetch ``requests`` and append one row for each to ``table``.

    ``requests`` has the columns of ``PARAMETERS``. With ``on_error="skip"`` a
    failed call is stored like any other, for the reject report; with
    ``"fail"`` nothing is stored and FetchFailed names the number of failures.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    checkpoint_root(spark)
    keys = PARAMETERS[table]
    answered = ask(table, number_rows(requests.select(*keys).distinct(), keys))
    if on_error == "fail":
        failed = answered.where(~_usable()).count()
        if failed:
            raise FetchFailed(f"{table}: {failed} responses are missing or unusable")
    rows = answered.withColumn("fetched_at", F.lit(datetime.now(timezone.utc)))
    if "response_id" in SCHEMAS[table].fieldNames():
        last = _known(spark, source_dir, table).agg(F.max("response_id")).first()[0] or 0
        rows = rows.withColumn("response_id", F.col("request_id") + last)
    if table == "zone_lookups":
        rows = rows.withColumn("query", F.concat_ws(",", "latitude", "longitude"))
    rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table]]).write.mode("append").parquet(table_path(source_dir, table))


def fetch_sources(
    spark: SparkSession, source_dir: str, leagues: Sequence[str] | DataFrame, ask: Ask,
    seasons: tuple[int, int] = (2020, 2025), seasontypes: tuple[int, ...] = (2,), weeks: tuple[int, int] = (1, 17),
    on_error: str = "skip",
) -> None:
    """Fetch scoreboards, team and venue lists, then the venue pages and time zones not yet known.

    ``leagues`` are asked for in every list, unless it is a table that names
    the source of each league (source, league). Tables that do not exist yet
    are made, with an empty archive, so that a refresh can follow. Pages and
    zones whose earlier requests failed are asked for again.
    """
    if not isinstance(leagues, DataFrame):
        leagues = spark.createDataFrame([(table, league) for table in BY_LEAGUE for league in leagues], "source string, league string")
    if not files.exists(spark, table_path(source_dir, "scoreboard_raw")):
        spark.createDataFrame([], SCHEMAS["scoreboard_raw"]).write.parquet(table_path(source_dir, "scoreboard_raw"))

    def append(table: str, requests: DataFrame) -> None:
        append_responses(spark, source_dir, table, requests, ask, on_error)

    def unknown(table: str, wanted: DataFrame) -> DataFrame:
        answered = _known(spark, source_dir, table).where(_usable()).select(*PARAMETERS[table])
        return wanted.join(answered, list(PARAMETERS[table]), "left_anti")

    for table in BY_LEAGUE:
        asked = leagues.where(F.col("source") == table).select("league")
        append(table, ingest.expand_grid(asked, *seasons, seasontypes, *weeks) if table == "scoreboard_feed" else asked)
    index = read_table(spark, source_dir, "venue_index")
    append("venue_pages", unknown("venue_pages", ingest.venue_items(index).where("url is not null").select("url")))
    pages = read_table(spark, source_dir, "venue_pages")
    places = ingest.venue_coordinates(ingest.venue_fields(ingest.resolve_venue_documents(index, pages)))
    append("zone_lookups", unknown("zone_lookups", places.toDF("latitude", "longitude")))


def list_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """All responses of the five fetched tables: source, the request's parameters, http_status and body."""
    types = {name: SCHEMAS[table][name].dataType for table, names in PARAMETERS.items() for name in names}

    def of(table: str) -> DataFrame:
        stated = [F.col(c) if c in PARAMETERS[table] else F.lit(None).cast(kind).alias(c) for c, kind in types.items()]
        return read_table(spark, source_dir, table).select(F.lit(table).alias("source"), *stated, "http_status", "body")

    first, *others = map(of, PARAMETERS)
    for other in others:
        first = first.unionByName(other)
    return first


def repeat_fetch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat the whole fetch from the responses on record, into source tables of its own.

    Shows what a fetch asks for and what of it fails; a refresh can run on the new tables.
    """
    target = run_folder(spark, "fetched")
    leagues = [read_table(spark, source_dir, t).where("league is not null").select(F.lit(t).alias("source"), "league").distinct() for t in BY_LEAGUE]
    fetch_sources(spark, target, leagues[0].union(leagues[1]).union(leagues[2]), from_records(spark, source_dir))
    return list_responses(spark, target)
