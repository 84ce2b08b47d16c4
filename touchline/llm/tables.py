"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import run_folder

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts lineage in a way that survives lost executors, and gives the
    planner the table's true size, so it broadcasts only what is small.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_few_texts(spark: SparkSession) -> None:
    """Texts can be long: from now on, send at most 500 rows to Python at a time, to bound its memory."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) not in range(1, 501):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


@contextmanager
def few_rows_at_a_time(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Send at most ``rows`` rows to Python at a time in jobs that run within this block.

    Texts can be long; this bounds their memory. The setting of the session comes back afterwards.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_columns_replaced(packed: DataFrame, original: list[str], added: dict[str, Column]) -> DataFrame:
    """Unpack the struct column ``doc`` and append ``added``, which win over equal names.

    Operators carry the caller's row as one struct, so its columns cannot
    clash with theirs.
    """
    lowered = {name.lower() for name in added}
    kept = [F.col("doc").getField(c).alias(c) for c in original if c.lower() not in lowered]
    return packed.select(*kept, *[column.alias(name) for name, column in added.items()])
