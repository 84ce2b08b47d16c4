"""Turning a table of requests into a table of fetched responses.

Requests are rows (``request_id``, ``url``, query parameters as a map); the
fetch runs inside ``mapInPandas`` on the executors, one transport call per
row, and returns ``request_id, http_status, body, error``: a failed call is a
row with an error, never a failed task. The transport is any picklable
callable ``(url, params, timeout) -> (status, body)``, so a real HTTP client,
a file-backed cache or an in-memory fake can be plugged in. Concurrency is
bounded by the number of partitions of the request table.

Fetch once and save the result before branching: a re-executed stage would
call the remote service again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "request_id bigint, http_status int, body string, error string"

Transport = Callable[[str, dict, float], tuple[int, str | None]]


def fetch_responses(requests: DataFrame, transport: Transport, timeout: float = 30.0,
                    partitions: int | None = None) -> DataFrame:
    """Call ``transport`` for every request row on the executors."""
    req = requests.select("request_id", "url", F.col("params").alias("params"))
    if partitions:
        req = req.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rid, url, params in zip(pdf["request_id"], pdf["url"], pdf["params"]):
                try:
                    status, body = transport(url, dict(params or {}), timeout)
                    out.append((rid, int(status), body, None))
                except Exception as exc:  # a failed call becomes an error row
                    out.append((rid, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["request_id", "http_status", "body", "error"])

    return req.mapInPandas(run, FETCH_SCHEMA)


def scoreboard_requests(spark, url: str, first_season: int = 2020, last_season: int = 2025,
                        seasontypes: tuple[int, ...] = (2,), first_week: int = 1, last_week: int = 17) -> DataFrame:
    """One request per (season, seasontype, week) cell, with its query parameters."""
    from touchline.operators.ingest import request_grid

    grid = request_grid(spark, first_season, last_season, seasontypes, first_week, last_week)
    ordinal = F.col("season") * 10_000 + F.col("seasontype") * 100 + F.col("week")
    return grid.select(
        ordinal.alias("request_id"), "season", "seasontype", "week", F.lit(url).alias("url"),
        F.create_map(
            F.lit("dates"), F.col("season").cast("string"),
            F.lit("seasontype"), F.col("seasontype").cast("string"),
            F.lit("week"), F.col("week").cast("string"),
        ).alias("params"),
    )


def split_fetches(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, rejected) fetches: usable means no error, status 200 and a JSON object body."""
    from touchline.operators.ingest import usable

    ok = usable(F.col("http_status"), F.try_parse_json(F.col("body"))) & F.col("error").isNull()
    return fetched.where(ok), fetched.where(~ok)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Append batches by column name, keeping duplicates; missing columns become NULL."""
    if not batches:
        raise ValueError("no batches to union")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
