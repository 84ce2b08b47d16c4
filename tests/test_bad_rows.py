"""Bad rows are set aside, absent columns are skipped, and bodies that are no JSON stay unusable."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from touchline.functions.parsing import MISSING_TOKENS
from touchline.operators import analytics, clean, filters, ingest
from touchline.operators.contracts import SCOREBOARD, TEAMS, VENUES
from touchline.plans import jobs, layers

GOOD = ("1", "2024-01-01T10:00Z", "5", "6", "1", "7", "3", None, " x ", "2024", "2", "1")


def _raw(spark, rows):
    """Made-up raw scoreboard rows in order."""
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], ", ".join(f"{c} string" for c in SCOREBOARD.columns) + ", at int")
    return table.select(*SCOREBOARD.columns, F.struct("at").alias(clean.ORD))


def test_bad_rows_are_listed_and_good_ones_cleaned(spark):
    def row(**changes):
        return tuple(changes.get(c, v) for c, v in zip(SCOREBOARD.columns, GOOD))

    rows = [row(team_score="TBD", opponent_score=""), row(), row(team_score="9"), row(game_id="NA", date=" soon "), row(game_id="NA", date=" soon "),
            row(game_id="2", venue_id="no number"), row(game_id="2", team_id=None)]
    found = clean.sort_out(_raw(spark, rows), SCOREBOARD)
    kept = {(r.game_id, r.team_id): (r.team_score, r.venue_id, r.venue_name) for r in found.where("fate = 'clean'").collect()}
    assert kept == {(1, 5): (7, None, " x "), (2, 5): (7, None, " x ")}
    faults = clean.list_faults(found, SCOREBOARD, F.lit(3)).collect()
    assert sorted(map(str, (tuple(r) for r in faults))) == sorted(map(str, [
        ("scoreboard", 3, "1", "team_score", "TBD", "unparsed"), ("scoreboard", 3, "1", "opponent_score", "", "missing"),
        *[("scoreboard", 3, "NA", "game_id", "NA", "missing"), ("scoreboard", 3, "NA", "date", " soon ", "unparsed")] * 2,
        ("scoreboard", 3, "2", "team_id", None, "missing"),
    ]))
    assert {tuple(r.raw) for r in found.where("fate = 'bad'").collect()} == {rows[0], rows[3], rows[6]}
    dropped = clean.clean_table(_raw(spark, rows), SCOREBOARD, on_null="drop")
    assert dropped.count() == 2
    with pytest.raises(clean.ContractViolation):
        clean.clean_table(_raw(spark, rows), SCOREBOARD)
    assert clean.sort_out(_raw(spark, rows).limit(0), SCOREBOARD).collect() == []
    assert clean.sort_out(_raw(spark, rows[1:3]), replace(SCOREBOARD, dedupe_subset=())).count() == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sorted_layers_agree_with_the_cleaners(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    listed = jobs.clean_with_quarantine(spark, source)
    missing = {(r.table_name, r.column_name): r["count"] for r in listed.where("problem = 'missing'").groupBy("table_name", "column_name").count().collect()}
    stops = {(r.table_name, r.column_name): r.violations for r in jobs.contract_violations(spark, source).where("check = 'non_null' and violations > 0").collect()}
    assert missing == stops
    assert listed.where(F.col("value").isin(*MISSING_TOKENS) != (F.col("problem") == "missing")).isEmpty()
    for contract, cleaner in ((SCOREBOARD, jobs.clean_scoreboard), (TEAMS, jobs.clean_teams), (VENUES, jobs.clean_venues)):
        if not any(table == contract.table_name for table, _ in stops):
            own = layers.sorted_out(spark, source, contract).where("fate = 'clean'").select(*contract.columns)
            assert own.exceptAll(cleaner(spark, source)).isEmpty() and cleaner(spark, source).exceptAll(own).isEmpty()


def test_absent_columns_are_skipped_with_a_warning(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    with pytest.warns(UserWarning, match="season, week"):
        found = jobs.unify_minimal_export(spark, source)
    whole = layers.outcomes(spark, source).select(*found.columns)
    assert found.columns[:7] == list(SCOREBOARD.required_columns) and len(found.columns) == 21
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
    bare = filters.team_game_outcomes(found.select("game_id", "opponent_score"))
    assert tuple(analytics.headline_kpis(bare.drop("is_win")).first())[1::2] == (None, None)
    assert bare.where("point_diff is not null or is_win is not null").isEmpty()
    assert {r.option for r in filters.filter_options(found).collect()} == {"team"}


def test_numbers_as_keys_are_no_json(spark):
    bodies = ['{"events": [], 1 : 2}', '{"events": [], "1" : 2}', '{"a": 01}', '[1, 2]', '{"a": [1 ,-2.5e3\n, "3 : 4"]}']
    table = spark.createDataFrame([(b,) for b in bodies], "body string")
    for parse in (ingest.parse_body, ingest.parse_body_text):
        assert [r[0] for r in table.select(ingest.is_json_object(parse(F.col("body")))).collect()] == [False, True, False, False, True]


def test_an_empty_reference_is_no_document(spark):
    items = [{"$ref": None, "id": 5, "fullName": "Stale"}, {"id": 6, "fullName": "Field"}, {"$ref": "u"}]
    index = spark.createDataFrame([(1, 200, json.dumps({"items": items}))], "response_id long, http_status int, body string")
    found = [(r.item_index, r.url, r.doc is not None) for r in ingest.venue_items(index).orderBy("item_index").collect()]
    assert found == [(0, None, False), (1, None, True), (2, "u", False)]


def test_default_names_are_the_first_in_code_point_order(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    names = sorted({r[0] for r in layers.outcomes(spark, source).select("team_team_name").collect() if r[0] is not None})
    assert {r[0] for r in jobs.two_team_comparison(spark, source).select("team_team_name").collect()} == set(names[:2])
    assert jobs.team_weekly_profile(spark, source).exceptAll(jobs.team_weekly_profile(spark, source, names[0])).isEmpty()
