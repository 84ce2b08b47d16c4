"""Allow or block URLs by host rules and, where none fits, by character models.

URLs that rules allow and URLs that rules block train two variable-order
Markov models. Other URLs are allowed if the log-likelihood ratio of the two,
per character, is above a limit calibrated on rule-judged URLs kept back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.char_models import Encoder, count_grams, fit, sample_by_label, score
from touchline.llm.tables import read_table, with_columns_replaced

ALLOW, BLOCK = "allow", "block"
# (host, start of the path, verdict)
RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
ORDER = 6
URLS_PER_VERDICT = 50_000
CALIBRATION_SHARE = 0.1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Empty for a null or for a URL without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule whose host, or a subdomain of it, and path start fit; else null.

    ``rules`` is a short list kept by hand; it becomes part of the query plan.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for own, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def train(judged: DataFrame, urls_per_verdict: int = URLS_PER_VERDICT) -> dict | None:
    """Models of the URLs with each verdict in ``judged`` (url, label), and the limit between them.

    They are fitted on about ``urls_per_verdict`` URLs of each verdict, less a
    tenth that sets the limit. None unless both verdicts occur.
    """
    sample = sample_by_label(judged.where(F.col("url") != ""), F.col("url"), urls_per_verdict)
    kept_back = F.pmod(F.xxhash64(F.lit("calibration"), "url"), F.lit(1000)) < 1000 * CALIBRATION_SHARE
    texts = sample.select("label", F.col("url").alias("text"), kept_back.alias("kept_back"))
    counts = count_grams(texts.where("not kept_back"), ORDER, letters_only=False).toPandas()
    if counts["label"].nunique() < 2:
        return None
    model = fit(counts, ORDER, kneser_ney=False) | {"limit": 0.0}
    ratio = likelihood_ratio(F.col("text"), judged, model)
    # The middle between the verdicts' medians, which the number of URLs of each does not move.
    middle = texts.where("kept_back").select("label", ratio.alias("ratio")).groupBy("label").agg(F.percentile("ratio", 0.5)).collect()
    if len(middle) == 2:
        model["limit"] = sum(row[1] for row in middle) / 2
    return model


def likelihood_ratio(url: Column, rows: DataFrame, model: dict) -> Column:
    """Log-likelihood as an allowed URL less that as a blocked one, per character."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = Encoder(ORDER, letters_only=False)
        allow, block = map(shared.value["labels"].index, (ALLOW, BLOCK))
        for urls in batches:
            sums, n = score(urls.tolist(), shared.value, encode)
            yield pd.Series((sums[:, allow] - sums[:, block]) / np.maximum(n, 1))

    return ratio(F.coalesce(url, F.lit("")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, verdict and ratio; columns of these names are replaced.

    A null or empty url is blocked. If the rules allow no URL of the table, or
    block none, there is nothing to learn from, and URLs without a rule are
    allowed. Repeated rows give repeated results.
    """
    host, path = host_and_path(F.col("url"))
    ruled = longest_rule(host, path, rules)
    model = train(pages.select("url", ruled["verdict"].alias("label")).where("label is not null"))
    ratio = F.lit(0.0) if model is None else likelihood_ratio(F.col("url"), pages, model)
    judged = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("doc"),
        F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"), ruled.alias("ruled"), ratio.alias("ratio"),
    )
    limit = 0.0 if model is None else model["limit"]
    guess = F.when((F.col("url") != "") & (F.col("ratio") >= limit), ALLOW).otherwise(BLOCK)
    return with_columns_replaced(
        judged,
        pages.columns,
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("ruled.rule"),
            "verdict": F.coalesce("ruled.verdict", guess),
            "ratio": F.col("ratio"),
        },
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, going by their URLs?"""
    found = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
    return found.select("page_id", "host", "path", "rule", "verdict", "ratio")
