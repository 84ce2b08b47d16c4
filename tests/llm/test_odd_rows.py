"""Every operator gives a defined result for odd rows, clashing names and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    repeated_strings,
    secret_scan,
    simhash,
    url_filter,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, doc string, key string, spans string, hits string, taken string"
LONG = "a long line of words that goes on and on " * 2000
TEXTS = [None, "", " \n\t", "...", "word", "same text here", "same text here", LONG, "é" * 500, "tie", "tie"]
ROWS = [(i, t, None if i % 3 else "en", None if i % 2 else "s", None, *"abcdef") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[5], (None, "no id", "en", "s", 1, *"abcdef"), (None, None, None, None, None, *[None] * 6)]


def _mix(docs):
    return mixing.mix_sources(docs, mixing.word_count(F.col("text")), F.lit(1.0))


def _decontaminate(docs):
    items = docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id in (0, 1, 4)")
    return decontamination.remove_benchmark_passages(docs, items, max_share=1.0)


def _identify(docs):
    return language_id.identify_languages(docs, language_id.train(docs))


SAME_ROWS = [_mix, line_dedup.remove_repeated_lines, secret_scan.scan_secrets, _identify,
             simhash.near_duplicate_groups, _decontaminate, repeated_strings.cut_repeated_strings]


@pytest.mark.parametrize("operator", SAME_ROWS, ids=lambda f: f.__name__)
def test_one_result_for_each_row(spark, operator):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = operator(docs)
    assert len(set(found.columns)) == len(found.columns)
    assert sorted(str(r.doc_id) for r in found.collect()) == sorted(str(r[0]) for r in ROWS)
    assert operator(docs.limit(0)).collect() == []


def test_pages_of_odd_rows(spark):
    pages = [(1, None, None), (2, "no scheme", ""), (3, "http://A.org/x\ny", "é" * 600), (3, "http://A.org/x\ny", "é" * 600), (None, "", "é" * 600)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("rule", F.lit("own"))
    found = {(r.page_id, r.url): (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table).collect()}
    assert found == {
        (1, None): ("", "", None, "block"), (2, "no scheme"): ("", "", None, "allow"),
        (3, pages[2][1]): ("a.org", "/x\ny", "org/", "allow"), (None, ""): ("", "", None, "block"),
    }
    marked = sorted((str(r.page_id), r.revisit, r.refers_to) for r in warc.mark_revisits(table).collect())
    assert marked == [("1", False, None), ("2", False, None), ("3", False, None), ("3", False, None), ("None", True, 3)]
    assert url_filter.judge_urls(table.limit(0)).collect() == [] and warc.mark_revisits(table.limit(0)).collect() == []
