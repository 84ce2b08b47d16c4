"""Identify the language of texts with Kneser-Ney character models.

The language whose model gives the lowest cross-entropy per character wins. A
text that even this model finds stranger than nearly all of its own language
is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.char_models import Encoder, count_grams, fit_all, sample_by_label, score_all
from touchline.llm.tables import read_table, send_few_texts, stored, with_columns_replaced

ORDER = 4
DOCUMENTS_PER_LANGUAGE = 2000
CALIBRATION_SHARE = 0.1
# Neighbouring characters repeat each other's evidence; so many count as independent at most.
INDEPENDENT_CHARACTERS = 20
# A text may exceed the usual cross-entropy by this many nats per character,
# and by so many standard errors more if it is short.
SLACK, STANDARD_ERRORS = 0.5, 4.0
UNKNOWN = "und"

PREDICTION = "lang_pred string, score double, entropy double, accepted boolean"


def train(docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> dict | None:
    """A model of all languages in ``docs`` (doc_id, text, lang); None if nothing is labelled.

    It is fitted on a sample of about ``documents_per_language`` whole texts of
    each language. A tenth of the sample is kept back to learn the usual
    cross-entropy of each language, but never all documents of one. A language
    of which nothing is kept back accepts every text that it fits best.
    """
    send_few_texts(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = sample_by_label(
        labelled.select("doc_id", "text", F.col("lang").alias("label")), F.col("doc_id"), documents_per_language
    )
    drawn = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(1000)) < 1000 * CALIBRATION_SHARE
    sample = stored(sample.select("label", "text", drawn.alias("drawn")), "language-sample")
    others = stored(sample.groupBy("label").agg(F.bool_or(~F.col("drawn")).alias("others")), "language-others")
    sample, kept_back = sample.join(others, "label"), F.col("drawn") & F.col("others")
    models = fit_all(count_grams(sample.where(~kept_back), ORDER, letters_only=True), ORDER, kneser_ney=True)
    if not models:
        return None
    model = {"models": models, "labels": [label for part in models for label in part["labels"]]}
    model["usual"], model["spread"] = np.full(len(model["labels"]), np.inf), np.zeros(len(model["labels"]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(ORDER, letters_only=True)
        for batch in batches:
            known = batch[batch["label"].isin(shared.value["labels"])]
            sums, n = score_all(known["text"].tolist(), shared.value["models"], encode)
            own = np.searchsorted(np.array(shared.value["labels"], object), known["label"].to_numpy(object))
            yield pd.DataFrame({"label": own, "entropy": -sums[np.arange(len(own)), own] / np.maximum(n, 1), "n": n})

    usual = (
        sample.where(kept_back)
        .select("label", "text")
        .mapInPandas(measure, "label int, entropy double, n long")
        .groupBy("label")
        .agg(
            F.percentile("entropy", 0.5).alias("median"),
            F.percentile(F.col("entropy"), 0.95).alias("high"),
            F.sqrt(F.percentile("n", 0.5)).alias("root"),
        )
        .collect()
    )
    for row in usual:
        model["usual"][row["label"]] = row["high"]
        model["spread"][row["label"]] = (row["high"] - row["median"]) * row["root"]
    return model


def predict(text: Column, docs: DataFrame, model: dict | None) -> Column:
    """A struct of lang_pred, score (0 to 1), entropy (nats per character) and accepted.

    A text that is null or has no letter is ``und``, of score 0, and not
    accepted; so is every text if there is no model.
    """
    send_few_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, encode = shared.value, Encoder(ORDER, letters_only=True)
        names = np.array(model["labels"], object)
        for texts in batches:
            sums, n = score_all(texts.tolist(), model["models"], encode)
            entropy = -sums / np.maximum(n, 1)[:, None]
            best = entropy.argmin(axis=1)
            least = entropy[np.arange(len(best)), best]
            weight = np.minimum(n, INDEPENDENT_CHARACTERS)[:, None]
            limit = model["usual"][best] + SLACK + STANDARD_ERRORS * model["spread"][best] / np.sqrt(np.maximum(n, 1))
            yield pd.DataFrame({
                "lang_pred": names[best],
                "score": 1 / np.exp((least[:, None] - entropy) * weight).sum(axis=1),
                "entropy": least,
                "accepted": least <= limit,
            })

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("entropy"), F.lit(False).alias("accepted"))
    if model is None:
        return unknown
    has_letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letters, of(F.coalesce(text, F.lit("")))).otherwise(unknown)


def identify_languages(docs: DataFrame, model: dict | None) -> DataFrame:
    """``docs`` with lang_pred, score, entropy and accepted; columns of these names are replaced.

    Only ``text`` matters to the prediction. Repeated rows give repeated results.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), predict(F.col("text"), docs, model).alias("p"))
    return with_columns_replaced(
        packed, docs.columns, {c.split()[0]: F.col("p").getField(c.split()[0]) for c in PREDICTION.split(", ")}
    )


def held_out(docs: DataFrame) -> Column:
    """A fixed quarter of the documents, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """What language is each document in?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(F.col("doc_id").isNotNull() & ~held_out(docs)))
    found = identify_languages(docs.drop("lang"), model)
    return found.select("doc_id", held_out(found).alias("held_out"), "lang_pred", "score", "entropy", "accepted")
