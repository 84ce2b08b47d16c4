"""WARC archives by round trip, vector search and URL judgements by brute force."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import url_filter, warc


def test_archives_round_trip(spark, tmp_folder):
    htmls = ["<p>é</p>" * 200, "short", "short", "<p>é</p>" * 200, None, "x" * 3_000_000]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.mark_revisits(pages), f"{tmp_folder}/warc", archive_bytes=500).persist()
    assert archives.agg(F.sum("records")).first()[0] == len(htmls)
    found = {r.page_id: r for r in warc.read_archives(archives, payloads=True).collect()}
    assert [found[i].record_type for i in range(6)] == ["revisit", *["response"] * 5]
    assert found[0].refers_to == 3 and found[0].payload is None and found[0].payload_bytes == 1800
    assert all(bytes(found[i].payload).decode() == (htmls[i] or "") for i in range(1, 6))
    assert all(r.intact and r.url == f"http://h/{i}" for i, r in found.items())


def test_damage_is_noticed():
    good = warc.record(1, "http://h", b"payload", "f07e5a815613c5abeddc4b682247a4c42d8a95df", None, False)
    changed = gzip.compress(good.replace(b"payload", b"paYload"))
    assert [r["intact"] for r in warc.read_records(io.BytesIO(gzip.compress(good) + changed))][1] is False
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.read_records(io.BytesIO(changed[: len(changed) // 2])))


def test_archives_of_other_tools_are_read():
    """A made-up crawl archive with records of all kinds, stated lengths and digests missing or in hex."""

    def record(kind, block, **more):
        head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}-7>", "Content-Length": str(len(block)), **more}
        lines = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in head.items())
        return gzip.compress(b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n")

    http = {"Content_Type": "application/http; msgtype=response"}
    digest = hashlib.sha1(b"caf\xe9").hexdigest()
    archive = [
        record("warcinfo", b"software: crawler\r\n", Content_Type="application/warc-fields"),
        record("request", b"GET / HTTP/1.1\r\nHost: h\r\n\r\n", Content_Type="application/http; msgtype=request"),
        record("response", b"HTTP/1.1 200 OK\nX-Name: \xe9\n\ncaf\xe9", **http),
        record("response", b"HTTP/1.1 200 OK\r\n\r\ncaf\xe9", WARC_Payload_Digest=f"sha1:{digest}", **http),
        record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\ncaf\xe9", WARC_Payload_Digest="md5:00", **http),
        record("response", b"HTTP/1.1 204 No Content", **http),
        record("revisit", b"", WARC_Refers_To="<urn:uuid:response-7>", **http),
        record("metadata", b"fetchTimeMs: 5"),
    ]
    found = list(warc.read_records(io.BytesIO(b"".join(archive)), payloads=True))
    assert [r["record_type"] for r in found] == ["warcinfo", "request", *["response"] * 4, "revisit", "metadata"]
    assert [r["payload"] for r in found] == [b"software: crawler\r\n", b"", *[b"caf\xe9"] * 3, b"", None, b"fetchTimeMs: 5"]
    assert [r["payload_bytes"] for r in found] == [19, 0, 4, 4, 9, 0, None, 14]
    assert [r["intact"] for r in found] == [True] * 4 + [False] + [True] * 3
    assert found[2]["payload_digest"] == found[3]["payload_digest"] == digest and found[6]["payload_digest"] is None
    assert {r["page_id"] for r in found} == {None} and found[0]["record_id"] == "<urn:uuid:warcinfo-7>"


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    urls = [f"http://a{i}.org/good/{i}" for i in range(200)] + [f"http://b{i}.com/casino-win/{i}" for i in range(200)]
    urls += ["https://x.net/good/5", "https://x.net/casino-win/5", "http://sub.a.org/bad/1?q", "http://xorg/good/1"]
    rules = (("org", "/", "allow"), ("a.org", "/bad/", "block"), ("com", "/", "block"))
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found[urls[-4]] == (None, "allow") and found[urls[-3]] == (None, "block")
    assert found[urls[-2]] == ("a.org/bad/", "block") and found[urls[-1]][0] is None
    assert found[urls[0]] == ("org/", "allow") and found[urls[200]] == ("com/", "block")


def test_accuracy_on_unseen_urls(spark, data_dir):
    """Models trained on most rule-judged pages judge the others as the rules do."""
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.1", "pages.parquet")).select("url")
    ruled = url_filter.longest_rule(*url_filter.host_and_path(F.col("url")))["verdict"]
    judged = pages.select("url", ruled.alias("label")).where("label is not null")
    tested = F.pmod(F.xxhash64("url"), F.lit(4)) == 0
    model = url_filter.train(judged.where(~tested))
    guess = F.when(url_filter.likelihood_ratio(F.col("url"), judged, model) >= model["limit"], "allow").otherwise("block")
    assert judged.where(tested).select((guess == F.col("label")).cast("int").alias("right")).agg(F.avg("right")).first()[0] > 0.85
