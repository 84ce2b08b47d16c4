"""Score texts with a language model that adds up all ways to cut their words into pieces.

A word can be read as one piece of a vocabulary of whole words, or as a
sequence of pieces of a public subword vocabulary. Every piece has a score,
the logarithm of its probability, and the probability of a text is the sum
over all segmentations. No piece reaches beyond a word, so the sum over a text
is the product of the sums over its words, each found by a forward recursion
over the lattice of its pieces.

The scores of whole words come from how often they occur, with one place for
all unknown words. Those of subwords come from their order in the vocabulary's
file and from how often its tokenizer uses them in the distinct words of the
training texts, since words that are still unknown look like those.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import few_rows_at_a_time, read_table, stored, with_columns_replaced

END = b""  # the end of a text, counted like a word
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# How the tokenizer of such a vocabulary splits text before it looks up pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRIOR_PIECES = 1000  # what the order in the file counts for, in occurrences of pieces
# What may be chosen for the share of spelled words and for the occurrences added to every word's own.
SPELLED_SHARES = (0.0001, 0.001, 0.01, 0.1, 0.3)
ADDED = (0.5, 1.0, 1.5, 2.0, 3.0)
WORDS_HELD = 400_000
# Words of at least this share of all tokens go to every task: never more than its inverse.
COMMON_SHARE = 1 / 500_000
COMMON_BYTES = 64

TALLY = "n_tokens long, n_known long, base_score double, score double, rare array<binary>, times array<int>"


@dataclass(frozen=True)
class Model:
    """What was learnt: a stored table of words (word, n, spelled) and what tasks need at hand."""

    words: DataFrame
    tokens: int
    distinct: int
    spelled_share: float
    added: float
    pieces: Broadcast
    common: Broadcast


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a vocabulary file with one base64 piece and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def spell(word: bytes, scores: dict[bytes, float], longest: int) -> float:
    """log10 of the summed probability of all ways to cut `` word`` into pieces."""
    text = b" " + word
    forward = [0.0]
    for end in range(1, len(text) + 1):
        ways = []
        for start in range(max(0, end - longest), end):
            score = scores.get(text[start:end])
            if score is not None:
                ways.append(forward[start] + score)
        best = max(ways)
        forward.append(best + math.log(sum([math.exp(way - best) for way in ways])))
    return forward[-1] / math.log(10)


def _speller(pieces: Broadcast):
    scores = pieces.value
    longest = max(map(len, scores))
    return lru_cache(100_000)(lambda word: spell(word, scores, longest))


def count_words(texts: DataFrame) -> DataFrame:
    """word, n: how often each lower-cased word occurs, and the end of a text; ``texts`` has text, not null."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text.encode().lower().split())
            counts[END] += len(batch)
            if len(counts) > WORDS_HELD:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_scores(words: DataFrame, ranks: dict[bytes, int]) -> dict[bytes, float]:
    """The natural logarithm of each piece's probability; ``words`` holds distinct words."""
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        total = np.zeros(max(shared.value.values()) + 1, np.int64)
        for batch in batches:
            text = b"".join(b" " + word for word in batch["word"]).decode()
            total += np.bincount(tokenizer.encode_ordinary(text), minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"piece": used, "n": total[used]})

    counted = words.where(F.col("word") != F.lit(END)).select("word").mapInPandas(count, "piece int, n long")
    found = dict(counted.groupBy("piece").agg(F.sum("n")).collect())  # no more than the vocabulary has
    harmonic = sum(1 / (rank + 1) for rank in ranks.values())
    total = sum(found.values()) + PRIOR_PIECES
    return {p: math.log((found.get(rank, 0) + PRIOR_PIECES / (rank + 1) / harmonic) / total) for p, rank in ranks.items()}


def known_score(n: Column, tokens: int, distinct: int, added: float = 1.0) -> Column:
    """log10 of the probability of a word seen ``n`` times (0: an unknown one), with ``added`` occurrences more of each."""
    return F.log10((n + added) / float(tokens + added * (distinct + 1)))


def mixed_score(known: Column, spelled: Column, share: float) -> Column:
    """log10 of the sum of both ways to read a word; ``spelled`` is null for the end of a text."""
    whole, cut = known + math.log10(1 - share), spelled + math.log10(share)
    more = F.greatest(whole, cut)
    return F.when(spelled.isNull(), whole).otherwise(more + F.log10(1 + F.pow(F.lit(10.0), F.least(whole, cut) - more)))


def train(docs: DataFrame, ranks: dict[bytes, int]) -> Model:
    """Learn from the texts of ``docs``; ``ranks`` is a byte-level subword vocabulary with all 256 bytes.

    The share of the probability that goes to spelled words, and the smoothing of whole ones, are
    those under which the training words are most likely when each occurrence is judged by the others.
    """
    spark = docs.sparkSession
    with few_rows_at_a_time(spark):
        counted = stored(count_words(docs.select(F.coalesce("text", F.lit("")).alias("text"))), "word-counts")
    pieces = spark.sparkContext.broadcast(piece_scores(counted, ranks))

    @F.pandas_udf("double")
    def spelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _speller(pieces)
        for words in batches:
            yield words.map(lambda word: own(word) if word else None).astype(float)

    words = stored(counted.select("word", "n", F.nanvl(spelled("word"), F.lit(None).cast("double")).alias("spelled")), "word-scores")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    choices = [(share, added) for share in SPELLED_SHARES for added in ADDED]
    others = [known_score(F.col("n") - 1, tokens - 1, distinct, added) for _, added in choices]
    likely = words.agg(*[F.sum(F.col("n") * mixed_score(one, F.col("spelled"), share)) for one, (share, _) in zip(others, choices)]).first()
    share, added = choices[int(np.argmax([x or 0.0 for x in likely]))]

    common = words.where((F.col("n") >= tokens * COMMON_SHARE) & (F.octet_length("word") <= COMMON_BYTES)).select(
        "word",
        known_score(F.col("n"), tokens, distinct).alias("base"),
        mixed_score(known_score(F.col("n"), tokens, distinct, added), F.col("spelled"), share).alias("score"),
    ).toPandas()
    at_hand = spark.sparkContext.broadcast(tuple(common[c].tolist() for c in common))
    return Model(words, tokens, distinct, share, added, pieces, at_hand)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without text, with n_tokens, n_known, base_score and score; columns of these names are replaced.

    ``score`` is log10 of the model's probability of the text, ``base_score``
    that of the add-one model of whole words alone. Words and the end of the
    text are its tokens; a null text is an empty one. Repeated rows give
    repeated results.
    """
    pieces, common = model.pieces, model.common

    @F.pandas_udf(TALLY)
    def tally(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        at_hand = {word: scores for word, *scores in zip(*common.value)}
        for texts in batches:
            rows = []
            for text in texts:
                counts = Counter(text.encode().lower().split())
                counts[END] = 1
                known, base, score, rare, times = 0, 0.0, 0.0, [], []
                for word, n in counts.items():
                    scores = at_hand.get(word)
                    if scores is None:
                        rare.append(word)
                        times.append(n)
                    else:
                        known += n
                        base += n * scores[0]
                        score += n * scores[1]
                rows.append((counts.total(), known, base, score, rare, times))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in TALLY.split(", ")])

    @F.pandas_udf("double")
    def unknown(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _speller(pieces)
        for words in batches:
            yield words.map(lambda word: own(word) if word else 0.0).astype(float)

    kept = [c for c in docs.columns if c.lower() != "text"]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("doc"), tally(F.coalesce("text", F.lit(""))).alias("t"))
    with few_rows_at_a_time(docs.sparkSession):
        tallied = stored(packed.select("doc", "t.*", F.monotonically_increasing_id().alias("row")), "text-tallies")
    rare = tallied.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.times")
    met = rare.join(model.words, "word", "left").select(
        "row", "times", "n", "spelled", F.when(F.col("n").isNull(), F.col("word")).alias("new")
    )
    base, whole = (known_score(F.coalesce("n", F.lit(0)), model.tokens, model.distinct, added) for added in (1.0, model.added))
    spelled = F.when(F.col("new") != F.lit(END), unknown("new")).otherwise(F.col("spelled"))
    scored = met.select(
        "row", "times", F.col("n").isNotNull().alias("known"), base.alias("base"), mixed_score(whole, spelled, model.spelled_share).alias("score")
    )
    sums = scored.groupBy("row").agg(
        F.sum(F.when(F.col("known"), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.col("base")).alias("more_base"),
        F.sum(F.col("times") * F.col("score")).alias("more_score"),
    )
    joined = tallied.drop("rare", "times").join(sums, "row", "left")
    return with_columns_replaced(joined, kept, {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known") + F.coalesce("more_known", F.lit(0)),
        "base_score": F.col("base_score") + F.coalesce("more_base", F.lit(0.0)),
        "score": F.col("score") + F.coalesce("more_score", F.lit(0.0)),
    })


def held_out(doc_id: Column) -> Column:
    """A fixed seventh of the documents, from which nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How likely is each document's text?

    ``vocabulary`` is the path of a subword vocabulary, by default a file in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    model = train(docs.where(~held_out(F.col("doc_id"))), ranks)
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
