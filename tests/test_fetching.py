"""A fake service feeds the source tables and, through them, a whole refresh."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from touchline.plans import fetching
from touchline.sources.tables import read_table

SERVICE = fetching.Service("fake:{league}/scores", "fake:{league}/teams", "fake:{league}/venues", "fake:zones")


def answer(url, params, timeout):
    """Made-up responses: two teams, one venue, one game a week, and no answer in week 3."""
    if url.endswith("/scores"):
        if params["week"] == "3":
            raise TimeoutError("no answer")
        sides = [{"homeAway": side, "score": score, "team": {"id": team}} for side, score, team in (("home", 21, 1), ("away", 14, 2))]
        game = {"id": int(params["week"]), "date": "2024-09-08T00:20Z", "competitions": [{"venue": {"id": 5, "fullName": "Field"}, "competitors": sides}]}
        return 200, json.dumps({"events": [game]})
    if url.endswith("/teams"):
        return 200, json.dumps({"sports": [{"leagues": [{"teams": [{"team": {"id": i, "displayName": f"Team {i}"}} for i in (1, 2)]}]}]})
    if url.endswith("/venues"):
        return 200, json.dumps({"items": ["fake:venue/5"]})
    if url == "fake:venue/5":
        return 200, json.dumps({"id": 5, "fullName": "Field", "geo": {"latitude": 40.5, "longitude": -80.25}})
    return 200, json.dumps({"timezone": "America/New_York"})


def test_failed_calls_can_end_the_fetch(spark, tmp_folder):
    with pytest.raises(fetching.FetchFailed, match="1 responses"):
        fetching.fetch_sources(spark, tmp_folder, ["L"], fetching.over_http(SERVICE, answer), (2024, 2024), (2,), (3, 3), on_error="fail")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_repeated_fetch_asks_for_all_once(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    found = fetching.repeat_fetch_job(spark, source).collect()
    asked = {tuple(r)[:8] for r in found}
    assert len(asked) == len(found)

    def rows(table):
        return read_table(spark, source, table).collect()

    latest = {}
    for table in ("scoreboard_feed", "team_feed", "venue_index"):
        for r in sorted(rows(table), key=lambda r: r.response_id):
            latest[table, r.league, *((r.season, r.seasontype, r.week) if table == "scoreboard_feed" else ())] = (r.http_status, r.body)
    grid = {
        ("scoreboard_feed", league, season, 2, week)
        for league in {key[1] for key in latest if key[0] == "scoreboard_feed"} - {None} for season in range(2020, 2026) for week in range(1, 18)
    }
    lists = {key for key in latest if key[0] != "scoreboard_feed" and key[1] is not None}
    by_league = {(r.source, r.league, *((r.season, r.seasontype, r.week) if r.source == "scoreboard_feed" else ())): (r.http_status, r.body) for r in found if r.league}
    assert by_league == {key: latest.get(key, (None, None)) for key in grid | lists}

    named = set()
    for table, league in lists:
        status, body = latest[table, league]
        if table == "venue_index" and status == 200:
            try:
                items = json.loads(body)["items"]
            except (ValueError, KeyError, TypeError):
                continue
            named |= {i.get("$ref") if isinstance(i, dict) else i for i in items or [] if isinstance(i, (dict, str))}
    assert {r.url for r in found if r.source == "venue_pages"} == named - {None, ""}
    places = {(r.latitude, r.longitude) for r in found if r.source == "zone_lookups"}
    zones = {(r.latitude, r.longitude) for r in rows("zone_lookups")}
    assert places and places & zones


def test_failed_pages_are_asked_for_again(spark, tmp_folder):
    """A made-up service whose venue page fails at first."""
    def failing(url, params, timeout):
        return (503, None) if url == "fake:venue/5" else answer(url, params, timeout)

    for transport in (failing, answer, answer):
        fetching.fetch_sources(spark, tmp_folder, ["L"], fetching.over_http(SERVICE, transport), (2024, 2024), (2,), (1, 1))
    assert sorted(r.http_status for r in read_table(spark, tmp_folder, "venue_pages").collect()) == [200, 503]
    assert read_table(spark, tmp_folder, "zone_lookups").count() == 1


def test_rows_are_numbered_in_order_over_partitions(spark):
    numbered = fetching.number_rows(spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(9), ["v"])
    assert sorted((r.request_id, r.v) for r in numbered.collect()) == [(i + 1, i) for i in range(1000)]
