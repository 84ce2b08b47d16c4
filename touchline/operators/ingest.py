"""Flatten fetched JSON responses into raw (text) tables.

Every fetch is one row holding the HTTP status and the response body. A body is
parsed once per row into a ``VARIANT`` with ``try_parse_json`` and then cast to
an explicit payload schema with ``try_variant_get``; that cast is lenient per
field, so one malformed event or item only nulls itself and never drops its
siblings or fails the task. Leaf values are read as ``STRING``: strings and
numbers come out exactly as sent (numbers are put in quotes before parsing).
Of a repeated key the last value counts.

Everything here is narrow (per-row) work except the venue page lookup and the
time-zone lookup, which are equi-joins on the URL and on the coordinate pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import parse_finite_double

SCOREBOARD_PAYLOAD = (
    "struct<events: array<struct<"
    "id: string, date: string, "
    "competitions: array<struct<"
    "venue: struct<id: string, fullName: string, name: string>, "
    "competitors: array<struct<homeAway: string, score: string, team: struct<id: string>>>"
    ">>>>>"
)

TEAM_PAYLOAD = (
    "struct<sports: array<struct<leagues: array<struct<teams: array<struct<team: struct<"
    "id: string, displayName: string, abbreviation: string, location: string, "
    "color: string, alternateColor: string, logos: array<struct<href: string>>"
    ">>>>>>>>"
)

VENUE_DOCUMENT = (
    "struct<id: string, fullName: string, name: string, capacity: string, "
    "address: struct<city: string, state: string, zipCode: string>, "
    "geo: struct<latitude: string, longitude: string>>"
)

RAW_GAME_COLUMNS = (
    "game_id", "date", "team_id", "opponent_id", "is_home", "team_score",
    "opponent_score", "venue_id", "venue_name", "season", "seasontype", "week",
)

RAW_TEAM_COLUMNS = (
    "team_id", "team_name", "team_abbreviation", "team_location", "team_color",
    "team_alternate_color", "team_logo",
)

RAW_VENUE_COLUMNS = (
    "venue_id", "venue_name", "venue_city", "venue_state", "venue_zip",
    "venue_capacity", "venue_grass", "venue_lat", "venue_lon", "timezone",
)


# The next number outside a string, after all that stands before it. A number that stands
# where a key belongs stays bare, so that such a body still does not parse.
NUMBER = (
    r'\G([^"0-9-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9-]*+)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,}\]])(?!\s*:)"
)


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, NULL when it is not well-formed JSON."""
    return F.try_parse_json(body)


def parse_body_text(body: Column) -> Column:
    """As ``parse_body``, with every number as a string of just the characters sent."""
    return F.try_parse_json(F.regexp_replace(body, NUMBER, '$1"$2"'))


def is_json_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object (never NULL)."""
    return F.coalesce(v.try_cast("map<string,variant>").isNotNull(), F.lit(False))


def usable(status: Column, v: Column) -> Column:
    """A fetch is usable when it returned 200 and its body is a JSON object."""
    return F.coalesce(status == 200, F.lit(False)) & is_json_object(v)


def reject_reason(status: Column, v: Column) -> Column:
    """Why a fetch is unusable, or NULL when it is usable."""
    return (
        F.when(~F.coalesce(status == 200, F.lit(False)), F.lit("http_status"))
        .when(~is_json_object(v), F.lit("not_json"))
    )


def first_nonempty(a: Column, b: Column) -> Column:
    return F.coalesce(F.nullif(a, F.lit("")), b)


# --------------------------------------------------------------------------
# scoreboard responses
# --------------------------------------------------------------------------

def with_scoreboard_payload(feed: DataFrame) -> DataFrame:
    """Add ``_payload`` (typed body) and ``_usable`` to scoreboard fetches."""
    v = parse_body_text(F.col("body"))
    return (
        feed.withColumn("_v", v)
        .withColumn("_usable", usable(F.col("http_status"), F.col("_v")))
        .withColumn("_reason", reject_reason(F.col("http_status"), F.col("_v")))
        .withColumn("_payload", F.try_variant_get(F.col("_v"), "$", SCOREBOARD_PAYLOAD))
        .drop("_v")
    )


def resolve_sides(competitors: Column) -> tuple[Column, Column]:
    """Home and away competitor structs of one competition.

    The last competitor labelled home (away) wins; without such a label the
    first (second) competitor stands in, as the upstream feed lists home first.
    """
    home = F.coalesce(
        F.try_element_at(F.filter(competitors, lambda c: c["homeAway"] == "home"), F.lit(-1)),
        F.get(competitors, 0),
    )
    away = F.coalesce(
        F.try_element_at(F.filter(competitors, lambda c: c["homeAway"] == "away"), F.lit(-1)),
        F.get(competitors, 1),
    )
    return home, away


def flatten_scoreboard(feed: DataFrame) -> DataFrame:
    """Two raw team-game rows per usable event: the home row, then the away row.

    Output: ``response_id, event_index`` plus the twelve raw game columns as
    text. Events whose first competition has fewer than two competitors give no
    rows. Season, season type and week come from the request, not the body.
    """
    p = with_scoreboard_payload(feed.where("http_status = 200"))  # other unusable bodies have no events
    events = p.select(
        "response_id", "season", "seasontype", "week",
        F.posexplode(F.col("_payload.events")).alias("event_index", "e"),
    )
    comp = F.get(F.col("e.competitions"), 0)
    games = events.select(
        "response_id", "event_index", "season", "seasontype", "week",
        F.col("e.id").alias("game_id"),
        F.col("e.date").alias("date"),
        comp["venue"]["id"].alias("venue_id"),
        first_nonempty(comp["venue"]["fullName"], comp["venue"]["name"]).alias("venue_name"),
        comp["competitors"].alias("cs"),
    ).where(F.size("cs") >= 2)
    home, away = resolve_sides(F.col("cs"))

    def side(is_home: str, me: Column, other: Column) -> Column:
        return F.struct(
            F.col("game_id").alias("game_id"),
            F.col("date").alias("date"),
            me["team"]["id"].alias("team_id"),
            other["team"]["id"].alias("opponent_id"),
            F.lit(is_home).alias("is_home"),
            me["score"].alias("team_score"),
            other["score"].alias("opponent_score"),
            F.col("venue_id").alias("venue_id"),
            F.col("venue_name").alias("venue_name"),
            F.col("season").cast("string").alias("season"),
            F.col("seasontype").cast("string").alias("seasontype"),
            F.col("week").cast("string").alias("week"),
        )

    return games.select(
        "response_id",
        F.col("event_index").cast("int").alias("event_index"),
        F.inline(F.array(side("1", home, away), side("0", away, home))),
    )


# --------------------------------------------------------------------------
# team lists
# --------------------------------------------------------------------------

def flatten_teams(feed: DataFrame) -> DataFrame:
    """One raw team row per entry of the first league of the first sport.

    Later sports and leagues are ignored; an entry without a team object gives
    a row of NULLs; the logo is the first logo's ``href``.
    """
    payload = F.try_variant_get(parse_body_text(F.col("body")), "$", TEAM_PAYLOAD)
    p = feed.where("http_status = 200").select("response_id", payload.alias("_payload"))
    league = F.get(F.get(F.col("_payload.sports"), 0)["leagues"], 0)
    entries = p.select("response_id", F.posexplode(league["teams"]).alias("team_index", "t"))
    t = F.col("t.team")
    return entries.select(
        "response_id",
        F.col("team_index").cast("int").alias("team_index"),
        t["id"].alias("team_id"),
        t["displayName"].alias("team_name"),
        t["abbreviation"].alias("team_abbreviation"),
        t["location"].alias("team_location"),
        t["color"].alias("team_color"),
        t["alternateColor"].alias("team_alternate_color"),
        F.get(t["logos"], 0)["href"].alias("team_logo"),
    )


# --------------------------------------------------------------------------
# venue lists and pages
# --------------------------------------------------------------------------

def venue_items(index: DataFrame) -> DataFrame:
    """Classify every item of every usable venue list.

    Output: ``response_id, item_index, url, doc`` where ``url`` is set for a
    non-empty string item or a ``$ref`` object and ``doc`` for an inline,
    non-empty venue object. Other items (null, numbers, booleans, lists, empty
    strings, empty objects) are junk: they get neither and resolve to nothing.
    """
    items = F.try_variant_get(F.col("_v"), "$.items", "array<variant>")
    texts = F.try_variant_get(parse_body_text(F.col("body")), "$.items", "array<variant>")
    lists = (
        index.where("http_status = 200")
        .withColumn("_v", parse_body(F.col("body")))
        .select("response_id", F.posexplode(F.arrays_zip(items.alias("item"), texts.alias("text"))).alias("item_index", "both"))
        .select("response_id", "item_index", "both.item", "both.text")
    )
    kind = F.schema_of_variant(F.col("item"))
    is_str = kind == "STRING"
    as_obj = F.col("item").try_cast("map<string,variant>")
    is_obj = as_obj.isNotNull()
    ref = F.try_variant_get(F.col("item"), '$["$ref"]', "string")
    refers = F.map_contains_key(as_obj, "$ref")  # also when the reference is null, and so leads nowhere
    return lists.select(
        "response_id",
        F.col("item_index").cast("int").alias("item_index"),
        F.when(is_str, F.nullif(F.try_variant_get(F.col("item"), "$", "string"), F.lit("")))
        .when(is_obj & refers, ref)
        .alias("url"),
        F.when(is_obj & ~refers & (F.size(as_obj) > 0), F.col("text")).alias("doc"),
    )


def usable_pages(pages: DataFrame) -> DataFrame:
    """Venue pages that can serve as documents: ``url, doc``."""
    objects = F.filter(F.array(parse_body_text(F.col("body"))), is_json_object)  # a filter above would parse again
    return pages.where("http_status = 200").select("url", F.explode(objects).alias("page_doc"))


def resolve_venue_documents(index: DataFrame, pages: DataFrame) -> DataFrame:
    """Every resolvable venue item with its document: ``response_id, item_index, doc``.

    Referenced pages are found with an equi-join on the URL; items whose page
    is absent or unusable drop out here (they are reported by the reject job).
    """
    items = venue_items(index)
    linked = items.where(F.col("url").isNotNull()).join(usable_pages(pages), "url", "inner")
    inline = items.where(F.col("doc").isNotNull())
    return inline.select("response_id", "item_index", "doc").unionByName(
        linked.select("response_id", "item_index", F.col("page_doc").alias("doc"))
    )


def venue_fields(docs: DataFrame) -> DataFrame:
    """Project the raw venue columns (text) from resolved documents."""
    d = F.try_variant_get(F.col("doc"), "$", VENUE_DOCUMENT)
    grass = F.try_variant_get(F.col("doc"), "$.grass", "variant")
    return docs.select(
        "response_id", "item_index",
        d["id"].alias("venue_id"),
        first_nonempty(d["fullName"], d["name"]).alias("venue_name"),
        d["address"]["city"].alias("venue_city"),
        d["address"]["state"].alias("venue_state"),
        d["address"]["zipCode"].alias("venue_zip"),
        d["capacity"].alias("venue_capacity"),
        F.when(F.schema_of_variant(grass) == "BOOLEAN", grass.try_cast("boolean")).alias("venue_grass"),
        d["geo"]["latitude"].alias("venue_lat"),
        d["geo"]["longitude"].alias("venue_lon"),
    )


def zone_names(lookups: DataFrame) -> DataFrame:
    """Successful time-zone lookups: ``latitude, longitude, zone``.

    A lookup counts when it returned 200 with a JSON object whose ``timezone``
    is a string. Should a coordinate pair have been looked up more than once,
    the latest successful answer is used.
    """
    v = parse_body(F.col("body"))
    tz = F.try_variant_get(F.col("_v"), "$.timezone", "variant")
    ok = usable(F.col("http_status"), F.col("_v")) & F.coalesce(F.schema_of_variant(tz) == "STRING", F.lit(False))
    return (
        lookups.withColumn("_v", v)
        .where(ok)
        .groupBy("latitude", "longitude")
        .agg(F.max_by(tz.try_cast("string"), F.struct("fetched_at", "query")).alias("zone"))
    )


def lookup_timezones(coords: DataFrame, lookups: DataFrame) -> DataFrame:
    """Left-join distinct ``venue_lat, venue_lon`` pairs to their zone name.

    The coordinate table is small (one row per distinct venue location), so the
    lookup is a plain equi-join; any failure leaves ``timezone`` NULL.
    """
    zones = zone_names(lookups)
    return coords.join(
        zones,
        (coords["venue_lat"] == zones["latitude"]) & (coords["venue_lon"] == zones["longitude"]),
        "left",
    ).select("venue_lat", "venue_lon", F.col("zone").alias("timezone"))


def venue_coordinates(raw_venues: DataFrame) -> DataFrame:
    """Distinct numeric coordinate pairs of raw venue rows (both present)."""
    return (
        raw_venues.select(
            parse_finite_double(F.col("venue_lat")).alias("venue_lat"),
            parse_finite_double(F.col("venue_lon")).alias("venue_lon"),
        )
        .where(F.col("venue_lat").isNotNull() & F.col("venue_lon").isNotNull())
        .distinct()
    )


def flatten_venues(index: DataFrame, pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Raw venue rows with their time zone attached.

    Output: ``response_id, item_index`` and the ten raw venue columns; all are
    text except ``venue_grass`` (BOOLEAN) and ``timezone``.
    """
    raw = venue_fields(resolve_venue_documents(index, pages))
    keyed = raw.withColumn("_lat", parse_finite_double(F.col("venue_lat"))).withColumn(
        "_lon", parse_finite_double(F.col("venue_lon"))
    )
    zones = lookup_timezones(venue_coordinates(raw), lookups)
    joined = keyed.join(
        zones,
        (keyed["_lat"] == zones["venue_lat"]) & (keyed["_lon"] == zones["venue_lon"]),
        "left",
    )
    return joined.select(
        "response_id", "item_index",
        *[keyed[c] for c in RAW_VENUE_COLUMNS if c != "timezone"],
        zones["timezone"],
    )


def venue_page_rejects(index: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct URLs referenced by usable venue lists whose page is unusable."""
    urls = venue_items(index).where(F.col("url").isNotNull()).select("url").distinct()
    v = parse_body(F.col("body"))
    page_state = pages.select(
        "url", "http_status", reject_reason(F.col("http_status"), v).alias("reason")
    )
    joined = urls.join(page_state, "url", "left")
    return joined.select(
        F.lit("venue_pages").alias("source"),
        F.col("url").alias("ref"),
        F.col("http_status"),
        F.when(F.col("http_status").isNull(), F.lit("missing")).otherwise(F.col("reason")).alias("reason"),
    ).where(F.col("reason").isNotNull())


def response_rejects(feed: DataFrame, source: str) -> DataFrame:
    """Unusable fetches of one response table: ``source, ref, http_status, reason``."""
    v = parse_body(F.col("body"))
    return feed.select(
        F.lit(source).alias("source"),
        F.col("response_id").cast("string").alias("ref"),
        F.col("http_status"),
        reject_reason(F.col("http_status"), v).alias("reason"),
    ).where(F.col("reason").isNotNull())


def request_grid(spark, first_season: int = 2020, last_season: int = 2025,
                 seasontypes: tuple[int, ...] = (2,), first_week: int = 1, last_week: int = 17) -> DataFrame:
    """All requested (season, seasontype, week) cells, generated from one row."""
    return expand_grid(spark.range(1).drop("id"), first_season, last_season, seasontypes, first_week, last_week)


def expand_grid(rows: DataFrame, first_season: int = 2020, last_season: int = 2025,
                seasontypes: tuple[int, ...] = (2,), first_week: int = 1, last_week: int = 17) -> DataFrame:
    """Each row of ``rows`` repeated for every requested cell (generators, no join)."""
    cols = rows.columns
    def span(lo: int, hi: int) -> Column:
        return F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"))

    g = rows.select(*cols, F.explode(span(first_season, last_season)).alias("season"))
    g = g.select(*cols, "season", F.explode(F.array(*[F.lit(int(t)).cast("bigint") for t in seasontypes])).alias("seasontype"))
    return g.select(*cols, "season", "seasontype", F.explode(span(first_week, last_week)).alias("week"))


def feed_coverage(feed: DataFrame, first_season: int = 2020, last_season: int = 2025,
                  seasontypes: tuple[int, ...] = (2,), first_week: int = 1, last_week: int = 17) -> DataFrame:
    """Fetch and usable counts per league and requested cell, gaps as zeros."""
    p = with_scoreboard_payload(feed)
    cells = p.groupBy("league", "season", "seasontype", "week").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("_usable")).alias("usable"),
        F.sum(F.when(F.col("_usable"), F.when(F.col("_payload.events").isNull(), F.lit(0)).otherwise(F.size(F.col("_payload.events")))).otherwise(0)).alias("events"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    leagues = feed.select("league").distinct()
    full = expand_grid(leagues, first_season, last_season, seasontypes, first_week, last_week)
    return full.join(cells, ["league", "season", "seasontype", "week"], "left").select(
        "league", "season", "seasontype", "week",
        F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
        F.coalesce("usable", F.lit(0)).cast("bigint").alias("usable"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "last_fetched_at",
    )
