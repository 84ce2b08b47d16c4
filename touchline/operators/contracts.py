"""Declarative table contracts for the cleaners.

A contract names the columns a raw layer must have, which of them may never be
missing, how each column is typed, which columns must parse for a row to be
kept, and the key that identifies a row. The cleaner turns it into Catalyst
expressions; nothing here touches data.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Contract:
    table_name: str
    columns: tuple[str, ...]
    required_columns: tuple[str, ...] = ()
    non_nullable: tuple[str, ...] = ()
    integer_columns: tuple[str, ...] = ()
    double_columns: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    drop_if_null: tuple[str, ...] = ()
    dedupe_subset: tuple[str, ...] = ()
    output_name: str = "clean"


SCOREBOARD_COLUMNS = (
    "game_id", "date", "team_id", "opponent_id", "is_home", "team_score",
    "opponent_score", "venue_id", "venue_name", "season", "seasontype", "week",
)
SCOREBOARD_REQUIRED = (
    "game_id", "date", "team_id", "opponent_id", "is_home", "team_score", "opponent_score",
)

SCOREBOARD = Contract(
    table_name="scoreboard",
    columns=SCOREBOARD_COLUMNS,
    required_columns=SCOREBOARD_REQUIRED,
    non_nullable=SCOREBOARD_REQUIRED,
    integer_columns=tuple(c for c in SCOREBOARD_COLUMNS if c not in ("date", "venue_name")),
    date_columns=("date",),
    drop_if_null=SCOREBOARD_REQUIRED,
    dedupe_subset=("game_id", "team_id"),
    output_name="scoreboard_clean",
)

TEAMS = Contract(
    table_name="teams",
    columns=(
        "team_id", "team_name", "team_abbreviation", "team_location", "team_color",
        "team_alternate_color", "team_logo",
    ),
    required_columns=("team_id", "team_name"),
    non_nullable=("team_id", "team_name"),
    integer_columns=("team_id",),
    drop_if_null=("team_id",),
    dedupe_subset=("team_id",),
    output_name="teams_clean",
)

VENUES = Contract(
    table_name="venues",
    columns=(
        "venue_id", "venue_name", "venue_city", "venue_state", "venue_zip",
        "venue_capacity", "venue_grass", "venue_lat", "venue_lon", "timezone",
    ),
    required_columns=("venue_id", "venue_name"),
    non_nullable=("venue_id", "venue_name"),
    integer_columns=("venue_id", "venue_capacity"),
    double_columns=("venue_lat", "venue_lon"),
    drop_if_null=("venue_id",),
    dedupe_subset=("venue_id",),
    output_name="venues_clean",
)

CONTRACTS = {c.table_name: c for c in (SCOREBOARD, TEAMS, VENUES)}
