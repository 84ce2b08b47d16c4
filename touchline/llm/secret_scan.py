"""Find credentials in texts, also ones whose parts mean little alone.

Assigned passwords and tokens, cloud access identifiers and long hexadecimal
runs are always reported. A bare 40-character secret is reported only near an
access identifier, and a service address only near both an access identifier
and a secret, bare or assigned, as together they make a usable credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import read_table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# An access identifier has 20 characters at least, a hexadecimal run 24.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
BARE_SECRET = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ADDRESS = r"""\b(?:https?|s3|jdbc:[a-z]+|postgres|mysql|redis|mongodb)://[^\s"'<>]+"""

# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "secret", "address")
BASE_KINDS = KINDS[:3]
ASSIGNED_FROM = 6
SCOPE = 500


def _spans(text: Column, kind: str, pattern: str, value_from: int = 0) -> Column:
    """Code-point spans of the leftmost non-overlapping matches.

    The texts between matches and the matches themselves give the positions.
    ``value_from`` drops matches whose second group is shorter.
    """
    regex = F.lit(pattern)
    matches = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(2)) if value_from else matches
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    span = "struct<kind:int,start:int,end:int,secret:boolean,fits:boolean>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        fits = piece["match"].isNotNull() & (F.length(piece["value"]) >= value_from)
        # An access identifier is no secret, even if it is assigned as a key.
        secret = F.lit(kind in ("assign", "secret")) & ~piece["value"].rlike(f"^{ACCESS}$")
        found = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), begin.alias("start"), end.alias("end"), secret.alias("secret"), fits.alias("fits")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(found).cast(f"array<{span}>")).alias("spans"))

    found = F.filter(F.aggregate(pieces, start, step)["spans"], lambda s: s["fits"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{span}>"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: doc_id and its spans, sorted by start and kind.

    ``spans`` is an array of (start, kind, end), kind an index into ``KINDS``;
    ends are exclusive and count code points. Null and empty texts have none.
    Parts belong together when they start within ``scope`` characters. Repeated
    rows give repeated results; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.concat(
            _spans(text, "assign", ASSIGN, ASSIGNED_FROM),
            _spans(text, "access", ACCESS),
            _spans(text, "hex", HEX),
            _spans(text, "secret", BARE_SECRET),
            _spans(text, "address", ADDRESS),
        ).alias("parts"),
    ).select("doc_id", "row", F.explode_outer("parts").alias("part"))
    # A frame of positions joins each part with all others in its scope
    # without making a row for every pair.
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-scope, scope)

    by_access = F.max(F.col("kind") == KINDS.index("access")).over(near)
    linked = found.select("doc_id", "row", "part.kind", "part.start", "part.end", "part.secret").select(
        "*", by_access.alias("by_access"), F.max("secret").over(near).alias("by_secret")
    )
    reported = (
        (F.col("kind") < len(BASE_KINDS))
        | ((F.col("kind") == KINDS.index("secret")) & F.col("by_access"))
        | ((F.col("kind") == KINDS.index("address")) & F.col("by_access") & F.col("by_secret"))
    )
    return linked.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.array_sort(F.collect_list(F.when(reported, F.struct("start", "kind", "end")))).alias("spans"),
    ).drop("row")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Which stretches of each document are credentials?"""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = map(count, range(len(BASE_KINDS)))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
