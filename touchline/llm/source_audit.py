"""Compare the sources of a corpus by the shares of their words.

Within each language, every source gives every common term a price: its share
of the source's words in billionths, smoothed and rounded down. Two sources are
as far apart as the sum, over all terms, of the differences in price.

A source has few different counts, so its terms fall into count levels. With
one indicator column for each source and level, the product of the indicator
matrix's transpose with the matrix counts, for every two sources, how many
terms are on each pair of levels. Pricing these joint tables gives all
distances exactly. The matrix is multiplied in blocks of terms and of sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import few_rows_at_a_time, read_table, stored

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TERMS_LISTED = 50
TERMS_PER_BLOCK = 512
SOURCES_PER_BLOCK = 32
LEVELS_AT_ONCE = 1024
TERMS_HELD = 400_000

# Terms are runs of ASCII letters and of all characters beyond ASCII; only A-Z is lower-cased.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents (that have it); several rows may share a term.

    Counts are added up within a task before they leave it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, having = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pd.DataFrame]:
            for (lang, source), terms in found.items():
                documents = having[lang, source]
                yield pd.DataFrame({
                    "lang": lang, "source": source, "term": [t.decode() for t in terms],
                    "n": list(terms.values()), "documents": [documents[t] for t in terms],
                })
            found.clear()
            having.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.encode().translate(_LETTERS).split()
                found[lang, source].update(terms)
                having[lang, source].update(set(terms))
            if sum(map(len, found.values())) > TERMS_HELD:
                yield from counted()
        yield from counted()

    return docs.select("lang", "source", "text").mapInPandas(count, "lang string, source string, term string, n long, documents long")


def price(n: Column, total: Column, kept: Column) -> Column:
    """The share of ``n`` in ``total`` in billionths, with every one of ``kept`` terms seen 5 times more; exact."""
    wide = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE)
    return F.lit(1).cast("long") + F.call_function("div", wide, (total + SMOOTHING * kept).cast("decimal(20,0)"))


def joint_costs(prices: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sums of absolute price differences between the columns ``left`` and ``right`` of ``prices``.

    ``prices`` has a row for each term and a column for each source.
    """

    def indicators(columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Some columns at a time: them, their one-hot matrix, its columns' prices and where each source's begin."""
        levels = [np.unique(prices[:, c], return_inverse=True) for c in columns]
        at = 0
        while at < len(columns):
            upto, size = at + 1, len(levels[at][0])
            while upto < len(columns) and size + len(levels[upto][0]) <= LEVELS_AT_ONCE:
                size += len(levels[upto][0])
                upto += 1
            starts = np.cumsum([0, *(len(values) for values, _ in levels[at : upto - 1])])
            hot = np.zeros((len(prices), size), np.float32)
            for start, (_, codes) in zip(starts, levels[at:upto]):
                hot[np.arange(len(prices)), start + codes] = 1
            yield np.arange(at, upto), hot, np.concatenate([values for values, _ in levels[at:upto]]), starts
            at = upto

    costs = np.zeros((len(left), len(right)), np.int64)
    across = list(indicators(right))
    for rows, hot, values, starts in indicators(left):
        for columns, other_hot, other_values, other_starts in across:
            terms = (hot.T @ other_hot).astype(np.int64)  # whole numbers up to the block's terms are exact
            priced = terms * np.abs(values[:, None] - other_values)
            costs[np.ix_(rows, columns)] = np.add.reduceat(np.add.reduceat(priced, starts, axis=0), other_starts, axis=1)
    return costs


def _block_costs(group: pd.DataFrame) -> pd.DataFrame:
    """Costs of all pairs of sources of one block of terms and two blocks of sources.

    Rows without a term carry the price of terms that a source lacks.
    """
    lacking = group["term"].isna()
    base = group[lacking].sort_values("number")
    numbers, cells = base["number"].to_numpy(), group[~lacking]
    terms, names = pd.factorize(cells["term"])
    prices = np.tile(base["price"].to_numpy(np.int64), (len(names), 1))
    prices[terms, np.searchsorted(numbers, cells["number"])] = cells["price"]
    left = np.flatnonzero(numbers // SOURCES_PER_BLOCK == group["i"].iloc[0])
    right = np.flatnonzero(numbers // SOURCES_PER_BLOCK == group["j"].iloc[0])
    costs = joint_costs(prices, left, right)
    a, b = np.meshgrid(numbers[left], numbers[right], indexing="ij")
    found = pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "cost": costs.ravel(), "terms": len(names)})
    return found[found["a"] < found["b"]].assign(lang=group["lang"].iloc[0])


def source_distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, a, b (numbers of sources, a below b) and cost.

    ``cells`` has lang, number, term, price and kept (the number of terms of
    the language); ``groups`` has lang, number, base (the price of a term that the
    source lacks) and kept for each source, numbered from 0 within its language.
    """
    parts = F.ceil(F.col("kept") / TERMS_PER_BLOCK)
    last = F.max("number").over(Window.partitionBy("lang"))
    sized = groups.select("lang", "number", "base", "kept", F.floor(last / SOURCES_PER_BLOCK).alias("last"))
    lacking = sized.where("kept > 0").select(
        "lang", "number", F.lit(None).cast("string").alias("term"), F.col("base").alias("price"), "last",
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"),
    )
    present = cells.withColumn("part", F.pmod(F.xxhash64("term"), parts)).join(
        sized.select("lang", "number", "last"), ["lang", "number"]
    )
    own = F.floor(F.col("number") / SOURCES_PER_BLOCK)
    dealt = lacking.unionByName(present.select(*lacking.columns)).select(
        "lang", "number", "term", "price", "part", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other")
    )
    blocks = dealt.select(
        "lang", "number", "term", "price", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )
    costs = blocks.groupBy("lang", "part", "i", "j").applyInPandas(_block_costs, "a long, b long, cost long, terms long, lang string")
    summed = costs.groupBy("lang", "a", "b").agg(F.sum("cost").alias("cost"), F.sum("terms").alias("terms"))
    a, b = (groups.select("lang", F.col("number").alias(n), F.col("base").alias(f"base_{n}"), *k) for n, k in (("a", ["kept"]), ("b", [])))
    # Terms that neither block of sources has cost the difference of the two prices for lacking one.
    absent = (F.col("kept") - F.col("terms")) * F.abs(F.col("base_a") - F.col("base_b"))
    return summed.join(a, ["lang", "a"]).join(b, ["lang", "b"]).select("lang", "a", "b", (F.col("cost") + absent).alias("cost"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, terms_listed: int = TERMS_LISTED) -> DataFrame:
    """lang, source, part, item, value and rank: how each source differs from the others of its language.

    Part ``pair`` has the distance to every other source, part ``term`` the
    terms that the source uses most beyond its language's average, at most
    ``terms_listed``. Terms count if at least ``least_documents`` documents of
    the language have them.

    ``docs`` has text, lang and source; a null in any of them is an empty
    text, and repeated rows count each. A source without any common term is
    compared like the others. An empty table gives an empty result.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_term = Window.partitionBy("lang", "term")
    with few_rows_at_a_time(docs.sparkSession):
        # One shuffle by language and term serves the sums by source and those of all sources.
        counts = count_terms(named).repartition("lang", "term").groupBy("lang", "term", "source").agg(
            F.sum("n").alias("n"), F.sum("documents").alias("documents")
        )
        everywhere = counts.select(
            "lang", "source", "term", "n",
            F.sum("documents").over(by_term).alias("having"),
            F.sum("n").over(by_term).alias("pooled"),
            (F.row_number().over(by_term.orderBy("source")) == 1).alias("first"),
        )
        common = stored(everywhere.where(F.col("having") >= least_documents).drop("having"), "common-terms")
    languages = common.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("kept"))
    totals = common.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = groups.select(
        "lang", "source", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long").alias("number"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "lang_total", "kept")],
    )
    lacking = F.when(F.col("kept") > 0, price(F.lit(0).cast("long"), F.col("total"), F.col("kept"))).otherwise(0)
    groups = stored(groups.withColumn("base", lacking), "corpus-sources")
    priced = common.join(groups, ["lang", "source"]).withColumns({
        "price": price(F.col("n"), F.col("total"), F.col("kept")),
        "average": price(F.col("pooled"), F.col("lang_total"), F.col("kept")),
    })

    costs = stored(source_distances(priced.select("lang", "number", "term", "price", "kept"), groups), "source-distances")
    both = costs.unionByName(costs.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "cost"))
    mine = groups.select("lang", "source", F.col("number").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = mine.join(other, "lang").where("a <> b").join(both, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("cost", F.lit(0)).alias("value")
    )
    terms = priced.where("price > average").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("price") - F.col("average")).alias("value")
    )
    ranking = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranking).unionByName(terms.withColumn("rank", ranking).where(F.col("rank") <= terms_listed))


def audit_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources differ from the others of their language, and by which words?"""
    return audit_sources(read_table(spark, folder, "documents").select("text", "lang", "source"))
