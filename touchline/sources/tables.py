"""Readers for the six source tables, always with explicit schemas.

The fetched-response tables hold one row per HTTP fetch (status plus raw body
text); ``scoreboard_raw`` is an archive of already flattened team-game rows
kept entirely as text. Reading with a declared schema avoids a schema-inference
pass over the files and makes a drifted file fail loudly instead of silently
changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCOREBOARD_COLUMNS = (
    "game_id", "date", "team_id", "opponent_id", "is_home", "team_score",
    "opponent_score", "venue_id", "venue_name", "season", "seasontype", "week",
)

SCHEMAS: dict[str, T.StructType] = {
    "scoreboard_raw": T.StructType([T.StructField(c, T.StringType()) for c in RAW_SCOREBOARD_COLUMNS]),
    "scoreboard_feed": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("league", T.StringType()),
        T.StructField("season", T.LongType()),
        T.StructField("seasontype", T.LongType()),
        T.StructField("week", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "team_feed": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("league", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "venue_index": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("league", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "venue_pages": T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "zone_lookups": T.StructType([
        T.StructField("query", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
}

SOURCE_TABLES = tuple(SCHEMAS)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text archive of team-game rows plus its file order.

    ``_file`` and ``_row`` come from the Parquet reader's hidden metadata
    (file path and row position inside the file), so "first row in file order"
    is well defined without a global sort or a single-partition numbering pass.
    """
    return read_table(spark, source_dir, "scoreboard_raw").select(
        *RAW_SCOREBOARD_COLUMNS,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
