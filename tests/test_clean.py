"""Contract cleaning: failure on missing values, parsing, first-row dedupe, accounting.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.operators import clean
from touchline.operators.contracts import SCOREBOARD, TEAMS

COLS = list(SCOREBOARD.columns)


def _raw(spark, rows):
    data = [tuple(r) + ((0, None, i, 0, 0),) for i, r in enumerate(rows)]
    schema = ", ".join(f"{c} string" for c in COLS) + ", _ord struct<src:int,file:string,pos:bigint,sub:bigint,side:int>"
    return spark.createDataFrame(data, schema)


def _row(game, team, opp, home="1", ts="21", os_="14", date="2020-09-01T00:20Z", season="2020", week="1"):
    return (game, date, team, opp, home, ts, os_, "9", " Field ", season, "2", week)


def test_missing_required_value_fails(spark):
    raw = _raw(spark, [_row("1", "10", "11"), _row("2", "10", "11", ts="NA")])
    with pytest.raises(clean.ContractViolation, match="1 rows have no team_score"):
        clean.clean_table(raw, SCOREBOARD)


def test_parse_drop_and_first_row_wins(spark):
    raw = _raw(spark, [
        _row("1", "10", "11", ts="24.0"),
        _row("1", "10", "11", ts="99"),          # later duplicate: dropped
        _row("2", "10", "11", ts="TBD"),         # unparseable score: dropped
        _row("3", "10", "11", date="TBD"),       # unparseable date: dropped
        _row("4", "12", "13", ts="1,000"),       # dropped
        _row("4", "12", "13", ts="7", week="07"),  # first valid row of its key
        _row(" 5 ", "12", "13", home="1.0"),
    ])
    out = {(r.game_id, r.team_id): r for r in clean.clean_table(raw, SCOREBOARD).collect()}
    assert sorted(out) == [(1, 10), (4, 12), (5, 12)]
    assert out[(1, 10)].team_score == 24
    assert out[(4, 12)].team_score == 7 and out[(4, 12)].week == 7
    assert out[(5, 12)].is_home == 1 and out[(5, 12)].venue_name == " Field "
    m = clean.clean_metrics(raw, SCOREBOARD).first()
    assert (m.raw_rows, m.dropped_rows_missing_required_values, m.dropped_duplicate_rows, m.clean_rows) == (7, 3, 1, 3)
    assert m.raw_rows == m.dropped_rows_missing_required_values + m.dropped_duplicate_rows + m.clean_rows


def test_cleaning_is_idempotent(spark):
    raw = _raw(spark, [_row("1", "10", "11"), _row("1", "10", "11", ts="3"), _row("2", "11", "10", home="0")])
    once = clean.clean_table(raw, SCOREBOARD, keep_order=True)
    as_text = [
        F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssXXX").alias(c) if c == "date" else F.col(c).cast("string")
        for c in COLS
    ]
    twice = clean.clean_table(once.select(*as_text, "_ord"), SCOREBOARD)
    assert sorted(once.drop("_ord").collect()) == sorted(twice.collect())


def test_team_contract_keeps_text(spark):
    data = [("1", " Alpha ", None, None, "00aa00", None, None, (1, 0)), ("1", "Alpha", None, None, None, None, None, (2, 0)),
            ("2", "alpha", None, None, None, None, None, (2, 1)), ("x", "Gamma", None, None, None, None, None, (3, 0))]
    schema = ", ".join(f"{c} string" for c in TEAMS.columns) + ", _ord struct<response_id:bigint,team_index:int>"
    out = clean.clean_table(spark.createDataFrame(data, schema), TEAMS).orderBy("team_id").collect()
    assert [(r.team_id, r.team_name, r.team_color) for r in out] == [(1, " Alpha ", "00aa00"), (2, "alpha", None)]


def test_contract_checks_report_absent_columns(spark):
    df = spark.createDataFrame([("1", None)], "team_id string, team_abbreviation string")
    got = {(r.check, r.column_name): r.violations for r in clean.contract_checks(df, TEAMS).collect()}
    assert got[("required_column", "team_name")] == 1 and got[("required_column", "team_id")] == 0
    assert got[("non_null", "team_id")] == 0


def test_accounting_counts_only_in_final_tasks(spark, tmp_folder):
    """Before a shuffle, the rows of a task that runs again would count twice."""
    raw = _raw(spark, [
        _row("1", "10", "11"), _row("1", "10", "11", ts="3"), _row("2", "10", "11", ts="TBD"), _row("x", "10", "11"),
        _row("NA", "10", "11"), _row("3", "10", "11", os_="NA"), _row(None, "12", "11"),
    ])
    kept, nulls, counts = clean.clean_table_accounted(raw, SCOREBOARD)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "CollectMetrics" in plan and "CollectMetrics" not in plan[plan.rindex("Exchange"):]
    kept.write.parquet(f"{tmp_folder}/kept")
    assert counts.get == {"raw": 7, "valid": 2, "clean": 1}
    assert {c: n for c, n in nulls.get.items() if n and c != "_rows"} == {"game_id": 2, "opponent_score": 1}


def test_both_sides_of_a_game_are_shuffled_together(spark):
    cleaned = clean.clean_table(_raw(spark, [_row("1", "10", "11")]), SCOREBOARD, check=False)
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    dealt = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert len(dealt) == 1 and "game_id" in dealt[0] and "team_id" not in dealt[0]
