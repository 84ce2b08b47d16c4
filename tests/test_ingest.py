"""Feed flattening on small hand-built responses (all payloads are made up)."""

from __future__ import annotations

import json

from touchline.operators import ingest
from touchline.sources.tables import SCHEMAS


def _feed(spark, bodies, status=200):
    rows = [(i + 1, None, "L1", 2020, 2, 1, status if not isinstance(b, tuple) else b[0],
             (b if not isinstance(b, tuple) else b[1])) for i, b in enumerate(bodies)]
    rows = [(r[0], None, r[2], r[3], r[4], r[5], r[6], r[7] if r[7] is None or isinstance(r[7], str) else json.dumps(r[7]))
            for r in rows]
    return spark.createDataFrame(rows, SCHEMAS["scoreboard_feed"])


def _comp(*competitors, venue=None):
    return {"competitors": list(competitors), "venue": venue}


def _c(team, score, side=None):
    d = {"team": {"id": team}, "score": score}
    if side is not None:
        d["homeAway"] = side
    return d


def test_scoreboard_sides_and_dirt(spark):
    events = [
        {"id": "g1", "date": "2020-09-01T00:20Z", "competitions": [_comp(_c("A", "21", "home"), _c("B", 14, "away"),
                                                                          venue={"id": 9, "fullName": "", "name": "Old"})]},
        {"id": 2, "date": "TBD", "competitions": [_comp(_c("B", "3", "away"), _c("A", "7", "home"))]},
        {"id": "g3", "competitions": [_comp(_c("C", "1"), _c("D", "2"))]},
        {"id": "g4", "competitions": [_comp(_c("E", "1", "home"), _c("F", "2", "home"))]},
        {"id": "g5", "competitions": [_comp(_c("E", "1", "away"), _c("F", "2"))]},
        {"id": "g6", "competitions": []},
        {"id": "g7", "competitions": [_comp(_c("A", "1", "home"))]},
        5,
        {"id": "g9", "competitions": [_comp(_c("X", " 24 ", "home"), _c("Y", "TBD", "away"), venue=None)]},
    ]
    feed = _feed(spark, [{"events": events}, (503, "<html>oops</html>"), '{"events": [', "[1, 2]", None])
    rows = {(r["game_id"], r["is_home"]): r for r in ingest.flatten_scoreboard(feed).collect()}
    assert len(rows) == 12
    g1h = rows[("g1", "1")]
    assert (g1h.team_id, g1h.opponent_id, g1h.team_score, g1h.opponent_score) == ("A", "B", "21", "14")
    assert (g1h.venue_id, g1h.venue_name, g1h.season, g1h.week, g1h.event_index) == ("9", "Old", "2020", "1", 0)
    assert rows[("2", "1")].team_id == "A" and rows[("2", "0")].team_id == "B"
    assert rows[("g3", "1")].team_id == "C" and rows[("g3", "0")].team_id == "D"
    # two home labels: the last wins for home; away falls back to the second competitor
    assert rows[("g4", "1")].team_id == "F" and rows[("g4", "0")].team_id == "F"
    # only an away label on the first competitor: the team plays itself
    assert rows[("g5", "1")].team_id == "E" and rows[("g5", "0")].team_id == "E"
    assert rows[("g9", "1")].team_score == " 24 " and rows[("g9", "1")].opponent_score == "TBD"
    assert rows[("g9", "1")].venue_id is None


def test_rejects(spark):
    feed = _feed(spark, [{"events": []}, (503, "<html>oops</html>"), '{"events": [', "[1, 2]", None, (500, None)])
    got = {(r.ref, r.reason) for r in ingest.response_rejects(feed, "scoreboard_feed").collect()}
    assert got == {("2", "http_status"), ("3", "not_json"), ("4", "not_json"), ("5", "not_json"), ("6", "http_status")}


def test_teams_first_league_only(spark):
    body = {"sports": [{"leagues": [
        {"teams": [{"team": {"id": 1, "displayName": " Alpha ", "logos": [{"href": "a.png"}, {"href": "b.png"}]}},
                   {"team": {"id": "2", "displayName": "Béta", "color": "00ff00", "logos": []}},
                   {"other": True}]},
        {"teams": [{"team": {"id": "3", "displayName": "Ignored"}}]}]}]}
    feed = spark.createDataFrame([(1, None, "L", 200, json.dumps(body))], SCHEMAS["team_feed"])
    rows = ingest.flatten_teams(feed).orderBy("team_index").collect()
    assert [(r.team_index, r.team_id, r.team_name, r.team_logo, r.team_color) for r in rows] == [
        (0, "1", " Alpha ", "a.png", None), (1, "2", "Béta", None, "00ff00"), (2, None, None, None, None)]


def test_venue_resolution(spark):
    items = ["u1", {"$ref": "u2", "name": "stale"}, {"id": "7", "fullName": "Inline", "capacity": "65,000",
                                                     "grass": "yes", "geo": {"latitude": "1.5", "longitude": 2}},
             None, 3, True, [], {}, "", "missing-url", "u404"]
    index = spark.createDataFrame([(1, None, "L", 200, json.dumps({"items": items}))], SCHEMAS["venue_index"])
    pages = spark.createDataFrame([
        ("u1", None, 200, json.dumps({"id": 5, "name": "Five", "address": {"zipCode": "01234"}, "grass": True,
                                      "geo": {"latitude": 10.25, "longitude": -3.5}})),
        ("u2", None, 200, json.dumps({"id": "6", "fullName": "Six", "capacity": 100})),
        ("u404", None, 404, None),
    ], SCHEMAS["venue_pages"])
    zones = spark.createDataFrame([
        ("q1", 10.25, -3.5, None, 200, json.dumps({"timezone": "Etc/Test", "latitude": 10.2})),
        ("q2", 1.5, 2.0, None, 429, None),
    ], SCHEMAS["zone_lookups"])
    rows = {r.item_index: r for r in ingest.flatten_venues(index, pages, zones).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert (rows[0].venue_id, rows[0].venue_name, rows[0].venue_zip, rows[0].venue_grass, rows[0].timezone) == (
        "5", "Five", "01234", True, "Etc/Test")
    assert (rows[1].venue_id, rows[1].venue_name, rows[1].venue_capacity) == ("6", "Six", "100")
    assert (rows[2].venue_capacity, rows[2].venue_grass, rows[2].venue_lat, rows[2].venue_lon, rows[2].timezone) == (
        "65,000", None, "1.5", "2", None)
    rej = {(r.ref, r.reason, r.http_status) for r in ingest.venue_page_rejects(index, pages).collect()}
    assert rej == {("missing-url", "missing", None), ("u404", "http_status", 404)}


def test_numbers_keep_their_text_and_repeated_keys_do_not_reject(spark):
    # a made-up response with numbers in several notations and a repeated key
    body = ('{"note": "a: 1, \\"b\\" 2", "events": [{"id": 7, "id": 8, "date": "d", "competitions": [{"competitors": ['
            '{"score": 24.0, "team": {"id": 1}}, {"score": 1e2, "team": {"id": 2}}]}]}]}')
    feed = spark.createDataFrame([(1, 2020, 2, 3, 200, body)], "response_id long, season long, seasontype long, week long, http_status int, body string")
    home = ingest.flatten_scoreboard(feed).where("is_home = '1'").first()
    assert (home.game_id, home.team_score, home.opponent_score) == ("8", "24.0", "1e2")
