"""Find the documents that match queries best, by weighted terms.

Tasks read the documents in blocks and search each block through an inverted
index of its own, so that neither texts nor posting lists are shuffled. Within
a block, a query's short posting lists are added up term by term. The sums
then act as one more list, beside the long ones: all of them are read document
by document, in small ranges of documents, and ranges whose greatest possible
score cannot reach the best results are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.decontamination import words_of
from touchline.llm.tables import few_rows_at_a_time, read_table, stored

TOP = 10
QUERY_BYTES_AT_ONCE = 2_000_000
POSTINGS_PER_BLOCK = 2_000_000
SHORT_POSTINGS = 4096  # lists are short as long as they have no more than this together
RANGE = 256

FOUND = "query int, doc_id long, score long"


class PostingList:
    """Ascending documents with their scores, and for each range of documents where it begins and its greatest score."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray, size: int):
        self.docs, self.scores = docs, scores
        self.starts = np.searchsorted(docs, np.arange(0, size + RANGE, RANGE))
        self.most = np.zeros(len(self.starts) - 1, np.int64)
        filled = self.starts[1:] > self.starts[:-1]
        if filled.any():
            self.most[filled] = np.maximum.reduceat(scores, self.starts[:-1][filled])


def add_up(lists: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The documents of all lists, ascending, and the sums of their scores."""
    docs = np.concatenate([d for d, _ in lists])
    order = np.argsort(docs, kind="stable")
    docs, scores = docs[order], np.concatenate([s for _, s in lists])[order]
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    return docs[starts], np.add.reduceat(scores, starts)


def best_documents(lists: Sequence[tuple[PostingList, int]], size: int, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents of a block by the sum of their scores times each list's factor; ties to the first."""
    lists = sorted((one for one in lists if len(one[0].docs)), key=lambda one: len(one[0].docs))
    short = int(np.searchsorted(np.cumsum([len(one.docs) for one, _ in lists]), SHORT_POSTINGS, "right"))
    long_ones = lists[short:]
    if short:
        summed = add_up([(one.docs, one.scores * times) for one, times in lists[:short]])
        long_ones = [(PostingList(*summed, size), 1), *long_ones]
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not long_ones:
        return found, scores
    bound = sum(one.most * times for one, times in long_ones)
    for part in np.argsort(-bound, kind="stable"):
        if bound[part] == 0 or len(found) == top and bound[part] < scores[-1]:
            break
        total = np.zeros(RANGE, np.int64)
        for one, times in long_ones:
            some = slice(one.starts[part], one.starts[part + 1])
            total[one.docs[some] - part * RANGE] += one.scores[some] * times
        good = np.flatnonzero(total >= (scores[-1] if len(found) == top else 1))
        found, scores = np.r_[found, good + part * RANGE], np.r_[scores, total[good]]
        first = np.lexsort((found, -scores))[:top]
        found, scores = found[first], scores[first]
    return found, scores


def search_block(
    rows: pd.DataFrame, queries: Sequence[dict[int, int]], weights: np.ndarray, top: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's number with the ids and scores of its ``top`` best documents among ``rows``.

    ``rows`` has doc_id, length (the document's m), terms and times; a query maps terms to how often it has them.
    """
    rows = rows.sort_values("doc_id", kind="stable")
    docs = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
    terms, times = (np.concatenate(rows[c].tolist()).astype(np.int64) for c in ("terms", "times"))
    length = rows["length"].to_numpy(np.int64)[docs]
    scores = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))
    order = np.argsort(terms, kind="stable")
    docs, scores, terms = docs[order], scores[order], terms[order]
    bounds = np.searchsorted(terms, np.arange(len(weights) + 1))
    lists = [PostingList(docs[a:b], scores[a:b], len(rows)) for a, b in zip(bounds, bounds[1:])]
    ids = rows["doc_id"].to_numpy(np.int64)
    for number, query in enumerate(queries):
        found, best = best_documents([(lists[t], n) for t, n in query.items()], len(rows), top)
        yield number, ids[found], best


def index_documents(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """doc_id, n (all terms of the text), and the terms in ``vocabulary`` with how many times each occurs; stored."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n long, terms array<int>, times array<int>")
    def postings(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                counts = Counter(words := words_of(text))
                own = [(known[t], n) for t, n in counts.items() if t in known]
                rows.append((len(words), [t for t, _ in own], [n for _, n in own]))
            yield pd.DataFrame(rows, columns=["n", "terms", "times"])

    with few_rows_at_a_time(docs.sparkSession):
        return stored(docs.select("doc_id", postings("text").alias("p")).select("doc_id", "p.*"), "search-index")


def _search(docs: DataFrame, items: Sequence[tuple], top: int) -> DataFrame:
    """query (its place in ``items``), doc_id and score: the best documents of every block."""
    spark = docs.sparkSession
    texts = [Counter(words_of(text)) for _, text in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts)))}
    queries = [{vocabulary[t]: n for t, n in text.items()} for text in texts]
    index = index_documents(docs, vocabulary)
    documents, total = index.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = dict(index.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * having.get(i, 0) + 1))) for i in range(len(vocabulary))]
    shared = spark.sparkContext.broadcast((queries, np.array(weights, np.int64)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def best(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = list(search_block(pd.concat(held), *shared.value, top))
            yield pd.DataFrame({
                "query": np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]),
                "doc_id": np.concatenate([ids for _, ids, _ in found]),
                "score": np.concatenate([scores for _, _, scores in found]),
            })

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["terms"].map(len).sum())
            if size >= POSTINGS_PER_BLOCK:
                yield from best(held)
                held, size = [], 0
        if held:
            yield from best(held)

    # Products wider than 64 bits are exact in decimals.
    length = F.expr(f"25 + (cast(n AS decimal(18,0)) * {75 * documents}BD) div {max(total, 1)}BD").alias("length")
    usable = index.where("doc_id is not null and size(terms) > 0")
    return usable.select("doc_id", length, "terms", "times").mapInPandas(search, FOUND)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents for every item.

    A term weighs the more the fewer documents have it, and repeats within a
    document count less and less, and less in longer documents.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Null and empty
    texts have no terms. Documents without an id count in the statistics but
    are not found. Repeated documents are found each; ties go to the smaller
    doc_id. Repeated items count once, and texts that share an item_id are
    searched by themselves. Very many items are searched in several turns.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    turns = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES_AT_ONCE
    ranking = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for turn in range(turns):
        part = [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()]
        if part:
            names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(part)], f"query int, item_id {kind}")
            best = _search(docs, part, top).withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top)
            found = found.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are most like each benchmark item?"""
    return search_documents(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
