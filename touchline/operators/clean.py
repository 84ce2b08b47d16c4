"""Contract-driven cleaning of the raw layers.

Order of steps, as the contracts require:

1. standardise column names;
2. turn empty strings and missing tokens into NULL;
3. check required columns and non-nullable values (the only action; a failed
   check raises before anything is written);
4. parse numbers and dates leniently;
5. drop rows whose required values did not parse;
6. keep the first row per key in input order.

Input order is carried by an orderable ``_ord`` column (file position for the
archive, response/element position for fetched feeds), so "first" is exact and
independent of partitioning. The dedupe is a ``row_number() == 1`` window, which
Spark plans with a partial ``WindowGroupLimit`` on both sides of the shuffle.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.parsing import (
    null_if_missing,
    parse_finite_double,
    parse_instant,
    parse_whole_number,
    standard_name,
)
from touchline.operators.contracts import Contract

ORD = "_ord"


class ContractViolation(ValueError):
    """A raw layer breaks its contract; the message names column and count."""


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard form (see ``standard_name``)."""
    return df.toDF(*[standard_name(c) for c in df.columns])


def blank_missing(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """NULL out empty strings and missing tokens in every text column."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]
    return df.withColumns({c: null_if_missing(F.col(c)) for c in text}) if text else df


def contract_checks(df: DataFrame, contract: Contract) -> DataFrame:
    """Violations per contract column: ``table_name, check, column_name, violations``.

    ``required_column`` is 1 when the column is absent; ``non_null`` counts its
    NULLs. All counts come from a single aggregate over the table.
    """
    present = set(df.columns)
    spark = df.sparkSession
    nulls = [c for c in contract.non_nullable if c in present]
    if nulls:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nulls])
        null_rows = counts.select(
            F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations"))
                for c in nulls
            ]))
        ).select(
            F.lit(contract.table_name).alias("table_name"),
            F.lit("non_null").alias("check"),
            "column_name", "violations",
        )
    else:
        null_rows = None
    missing = [c for c in contract.non_nullable if c not in present]
    req = spark.createDataFrame(
        [(contract.table_name, "required_column", c, 0 if c in present else 1) for c in contract.required_columns]
        + [(contract.table_name, "non_null", c, 1) for c in missing],
        "table_name string, check string, column_name string, violations bigint",
    )
    return req if null_rows is None else req.unionByName(null_rows)


def renaming_note(columns: Sequence[str]) -> str:
    """Which of ``columns`` the cleaner renames to their standard form."""
    renamed = [f"{c} to {standard_name(c)}" for c in columns if standard_name(c) != c]
    return f"renamed {', '.join(renamed)}" if renamed else "all column names were in standard form"


def enforce_contract(df: DataFrame, contract: Contract, stage: str = "before_cleaning") -> None:
    """Raise ``ContractViolation`` on the first failed check, in contract order."""
    rows = contract_checks(df, contract).collect()
    by = {(r["check"], r["column_name"]): r["violations"] for r in rows}
    missing = [c for c in contract.required_columns if by.get(("required_column", c), 0) > 0]
    if missing:
        raise ContractViolation(f"{contract.table_name} ({stage}): the table lacks {', '.join(missing)}")
    for c in contract.non_nullable:
        n = by.get(("non_null", c), 0)
        if n > 0:
            raise ContractViolation(
                f"{contract.table_name} ({stage}): {n} rows have no {c}"
            )


def warn_of_absent(df: DataFrame, expected: Sequence[str], purpose: str) -> list[str]:
    """Warn of ``expected`` columns that ``df`` lacks, and return them; nothing fails."""
    absent = [c for c in expected if c not in df.columns]
    if absent:
        warnings.warn(f"{purpose}: no column {', '.join(absent)}; what needs it is left out", stacklevel=2)
    return absent


def check_columns(df: DataFrame, contract: Contract, stage: str = "before_cleaning") -> None:
    """Raise when a required column is absent (a schema check, no data read)."""
    missing = [c for c in contract.required_columns if c not in df.columns]
    if missing:
        raise ContractViolation(f"{contract.table_name} ({stage}): the table lacks {', '.join(missing)}")


def raise_on_nulls(counts: dict, contract: Contract, stage: str = "before_cleaning") -> None:
    for c in contract.non_nullable:
        n = counts.get(c, 0)
        if n:
            raise ContractViolation(
                f"{contract.table_name} ({stage}): {n} rows have no {c}"
            )


def coerce(df: DataFrame, contract: Contract) -> DataFrame:
    """Parse the contract's integer, double and date columns; others stay as they are."""
    present = set(df.columns)
    exprs: dict[str, Column] = {}
    for c in contract.integer_columns:
        if c in present:
            exprs[c] = parse_whole_number(F.col(c))
    for c in contract.double_columns:
        if c in present:
            exprs[c] = parse_finite_double(F.col(c))
    for c in contract.date_columns:
        if c in present:
            exprs[c] = parse_instant(F.col(c))
    return df.withColumns(exprs) if exprs else df


def valid_row(df: DataFrame, contract: Contract) -> Column:
    cols = [c for c in contract.drop_if_null if c in df.columns]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_missing(df: DataFrame, contract: Contract) -> DataFrame:
    """Drop rows with a NULL in any present ``drop_if_null`` column."""
    cols = [c for c in contract.drop_if_null if c in df.columns]
    return df.dropna(subset=cols) if cols else df


def dedupe_first(df: DataFrame, keys: list[str], order: str = ORD) -> DataFrame:
    """Keep the first row per key in ``order``; NULL keys compare equal."""
    if not keys:
        return df
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def prepare(df: DataFrame, contract: Contract) -> DataFrame:
    """Steps 1-2: standard names and missing tokens (``_ord`` is kept)."""
    df = standardize_columns(df)
    return blank_missing(df, skip=(ORD,))


def parse_and_filter(prepared: DataFrame, contract: Contract) -> DataFrame:
    """Steps 4-5 on a prepared (and already checked) layer."""
    return drop_missing(coerce(prepared, contract), contract)


def _observed(df: DataFrame, into: Observation | None, **counts: Column) -> DataFrame:
    return df if into is None else df.observe(into, *[c.alias(name) for name, c in counts.items()])


def first_valid_per_key(
    prepared: DataFrame, contract: Contract, arrived: Observation | None = None, valid: Observation | None = None,
    filed_by: Column | None = None,
) -> DataFrame:
    """Steps 4-6 with a single shuffle and the parsing after it.

    Only the key columns are parsed before the shuffle (they decide where a
    row goes); every other column is parsed after it, spread over all shuffle
    partitions instead of the few tasks that scan large source files. Rows
    whose key does not parse can never be kept, so they get a per-row salt and
    cannot pile up in one partition. Rows are dealt by the first key column, so
    the two sides of a game, which have most values in common, are shuffled and
    stored together and compress well. The window is ordered valid-first, then
    by input order, so its first row is the first valid row of the key.

    Rows that will be stored in folders can be dealt for that at once:
    ``filed_by`` is the folder, made from the parsed first key column. Each
    task then holds few folders, and the write needs no second shuffle.

    ``arrived`` counts all rows (``_rows``) and the missing values of each
    non-nullable column, ``valid`` the rows that parse. Both count after the
    shuffle, so that counts stay exact when executors are lost: Spark adds up
    each final task once, but a task before a shuffle every time it runs.
    """
    keys = [k for k in contract.dedupe_subset if k in prepared.columns]
    required = [c for c in contract.non_nullable if c in prepared.columns]
    arrivals = {"_rows": F.count(F.lit(1))} | {c: F.count_if(F.col(f"_no_{c}" if c in keys else c).isNull()) for c in required}
    if not keys:
        return _observed(parse_and_filter(_observed(prepared, arrived, **arrivals), contract), valid, n=F.count(F.lit(1)))
    key_contract = Contract(contract.table_name, tuple(keys), integer_columns=tuple(
        k for k in keys if k in contract.integer_columns), double_columns=tuple(
        k for k in keys if k in contract.double_columns), date_columns=tuple(k for k in keys if k in contract.date_columns))
    # Parsed keys no longer tell a missing value from one that does not parse.
    present = {f"_no_{k}": F.when(F.col(k).isNotNull(), True) for k in keys if k in required and arrived is not None}
    keyed = coerce(prepared.withColumns(present) if present else prepared, key_contract)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    keyed = keyed.withColumn("_salt", F.when(any_null, F.xxhash64(F.col(ORD))).otherwise(F.lit(0).cast("bigint")))
    folder = [] if filed_by is None else ["_folder"]
    dealt = keyed.withColumn("_folder", filed_by).repartitionByRange("_folder", keys[0], "_salt") if folder else keyed.repartition(keys[0], "_salt")
    shuffled = _observed(dealt, arrived, **arrivals).drop(*present)
    rest = Contract(
        contract.table_name, contract.columns,
        integer_columns=tuple(c for c in contract.integer_columns if c not in keys),
        double_columns=tuple(c for c in contract.double_columns if c not in keys),
        date_columns=tuple(c for c in contract.date_columns if c not in keys),
    )
    typed = coerce(shuffled, rest).withColumn("_valid", valid_row(shuffled, contract))
    typed = _observed(typed, valid, n=F.count_if(F.col("_valid")))
    w = Window.partitionBy(*folder, *keys, "_salt").orderBy(F.col("_valid").desc(), F.col(ORD))
    ranked = typed.withColumn("_rn", F.row_number().over(w))
    return ranked.where((F.col("_rn") == 1) & F.col("_valid")).drop("_rn", "_valid", "_salt", *folder)


def clean_table_accounted(raw: DataFrame, contract: Contract):
    """Clean with the contract check and the row accounting folded into the consuming action.

    Returns ``(clean, nulls, counts)``. The caller writes ``clean`` to a
    staging location, without another shuffle, and calls
    ``raise_on_nulls(nulls.get, contract)`` before publishing it;
    ``counts.get`` then has ``raw``, ``valid`` and ``clean``. Absent required
    columns fail immediately.
    """
    prepared = prepare(raw, contract)
    check_columns(prepared, contract)
    arrived, valid, clean = Observation(), Observation(), Observation()
    kept = first_valid_per_key(prepared, contract, arrived, valid).observe(clean, F.count(F.lit(1)).alias("n"))

    class _Counts:
        @property
        def get(self) -> dict:
            return {"raw": arrived.get["_rows"], "valid": valid.get["n"], "clean": clean.get["n"]}

    return kept.select(*[c for c in contract.columns if c in kept.columns], ORD), arrived, _Counts()


def metrics_row(contract: Contract, counts: dict) -> dict:
    """The row accounting of one cleaning run as a plain record."""
    return {
        "table_name": contract.table_name,
        "raw_rows": counts["raw"],
        "raw_columns": len(contract.columns),
        "dropped_rows_missing_required_values": counts["raw"] - counts["valid"],
        "dropped_duplicate_rows": counts["valid"] - counts["clean"],
        "clean_rows": counts["clean"],
    }


def sort_out(raw: DataFrame, contract: Contract) -> DataFrame:
    """The clean rows and the bad rows of a raw layer, from one pass over it.

    A row is bad if a required column is missing or does not parse. Clean rows
    (``fate`` 'clean') are the first good row of each key, typed as the
    cleaner types them. Bad rows (``fate`` 'bad') are all kept, repeats too:
    ``raw`` holds the whole row as it came and ``faults`` each bad column
    with its name, value and problem ('missing' or 'unparsed').

    As in ``first_valid_per_key``, only the keys are parsed before the one
    shuffle, and rows without a key are spread by a salt.
    """
    raw = standardize_columns(raw)
    check_columns(raw, contract)
    columns = [c for c in contract.columns if c in raw.columns]
    keys = {k: f"_key_{k}" for k in contract.dedupe_subset if k in columns}
    keyed = coerce(blank_missing(raw.select(F.struct(*columns).alias("raw"), ORD, *keys), skip=(ORD,)), contract)
    keyed = keyed.withColumnsRenamed(keys)
    no_key = reduce(or_, [F.col(k).isNull() for k in keys.values()], F.lit(False))
    salt = F.when(no_key | F.lit(not keys), F.xxhash64(ORD)).otherwise(F.lit(0).cast("bigint"))
    dealt = keyed.withColumn("_salt", salt).repartition(*keys.values(), "_salt")
    typed = coerce(blank_missing(dealt.select("*", "raw.*"), skip=(ORD,)), contract)

    def fault(c: str) -> Column:
        was = F.col("raw")[c]
        problem = F.when(null_if_missing(was).isNull(), "missing").when(F.col(c).isNull(), "unparsed")
        named = F.struct(F.lit(c).alias("column_name"), was.alias("value"), problem.alias("problem"))
        return F.when(problem.isNotNull(), named)

    judged = typed.withColumn("faults", F.array_compact(F.array(*[fault(c) for c in contract.non_nullable])))
    bad = F.size("faults") > 0
    first = F.row_number().over(Window.partitionBy(*keys.values(), "_salt").orderBy(bad, ORD)) == 1
    return judged.withColumn("_first", first).where(bad | F.col("_first")).select(
        *columns, ORD, F.when(bad, F.col("raw")).alias("raw"), "faults", F.when(bad, "bad").otherwise("clean").alias("fate")
    )


def list_faults(sorted_rows: DataFrame, contract: Contract, response_id: Column) -> DataFrame:
    """One row for each bad value among the rows of ``sort_out``."""
    return sorted_rows.where("fate = 'bad'").select(
        F.lit(contract.table_name).alias("table_name"), response_id.cast("bigint").alias("response_id"),
        F.col("raw")[contract.dedupe_subset[0]].alias("record_id"), F.inline("faults"),
    )


def clean_table(raw: DataFrame, contract: Contract, check: bool = True, keep_order: bool = False,
                on_null: str = "fail", filed_by: Column | None = None) -> DataFrame:
    """Clean one raw layer against ``contract``.

    ``raw`` holds the contract columns plus ``_ord``. With ``check`` the
    contract is enforced first (one aggregate action). With ``on_null="drop"``
    rows that lack a required value are dropped instead. The result has the
    contract columns in order, plus ``_ord`` when ``keep_order`` is set.
    ``filed_by`` arranges checked rows for folders (see ``first_valid_per_key``).
    """
    if on_null not in ("fail", "drop"):
        raise ValueError(f"on_null must be 'fail' or 'drop', not {on_null!r}")
    if on_null == "drop":
        kept = sort_out(raw, contract).where("fate = 'clean'")
        return kept.select(*[c for c in contract.columns if c in kept.columns], *([ORD] if keep_order else []))
    prepared = prepare(raw, contract)
    if check:
        enforce_contract(prepared, contract)
    kept = first_valid_per_key(prepared, contract, filed_by=filed_by)
    cols = [c for c in contract.columns if c in kept.columns]
    return kept.select(*cols, *([ORD] if keep_order else []))


def clean_metrics(raw: DataFrame, contract: Contract, raw_columns: int | None = None) -> DataFrame:
    """Row accounting of one cleaning run, computed with a single shuffle.

    Rows are grouped by the dedupe key (with partial aggregation on the map
    side): the number of rows, of rows that survive parsing, and of keys with
    at least one surviving row give read, dropped and kept counts.
    """
    prepared = prepare(raw, contract)
    parsed = coerce(prepared, contract).withColumn("_valid", valid_row(prepared, contract))
    keys = [k for k in contract.dedupe_subset if k in parsed.columns]
    per_key = parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_valid")).alias("nv")
    ) if keys else parsed.groupBy(F.monotonically_increasing_id()).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_valid")).alias("nv")
    )
    ncols = raw_columns if raw_columns is not None else len([c for c in raw.columns if c != ORD])
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum("nv"), F.lit(0)).alias("valid_rows"),
        F.count_if(F.col("nv") > 0).alias("clean_rows"),
    )
    return totals.select(
        F.lit(contract.table_name).alias("table_name"),
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.lit(ncols).cast("int").alias("raw_columns"),
        (F.col("raw_rows") - F.col("valid_rows")).cast("bigint").alias("dropped_rows_missing_required_values"),
        (F.col("valid_rows") - F.col("clean_rows")).cast("bigint").alias("dropped_duplicate_rows"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
    )
