"""Fetching with a fake transport, batch union, and CSV archive order."""

from __future__ import annotations

import json
from touchline.sources import fetch


class FakeScoreboards:
    """Made-up responses for the test: week 3 fails, week 2 returns HTML."""

    def __call__(self, url, params, timeout):
        week = int(params["week"])
        if week == 3:
            raise TimeoutError("no answer")
        if week == 2:
            return 503, "<html>busy</html>"
        return 200, json.dumps({"events": [{"id": f"g{params['dates']}{week}"}]})


def test_fetch_and_split(spark):
    reqs = fetch.scoreboard_requests(spark, "https://example.invalid/scoreboard", 2020, 2020, (2,), 1, 4)
    got = fetch.fetch_responses(reqs, FakeScoreboards(), partitions=2)
    ok, bad = fetch.split_fetches(got)
    assert sorted(r.request_id for r in ok.collect()) == [20200201, 20200204]
    errors = {r.request_id: (r.http_status, r.error) for r in bad.collect()}
    assert errors[20200202][0] == 503 and errors[20200203][1].startswith("TimeoutError")


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([("y", 2, True)], "a string, id int, extra boolean")
    rows = fetch.union_batches(a, b, a).collect()
    assert [(r.id, r.a, r.extra) for r in rows] == [(1, "x", None), (2, "y", True), (1, "x", None)]
