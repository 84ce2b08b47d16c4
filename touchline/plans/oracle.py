"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each statement reads the six source tables registered as views under their
own names. The statements restate the jobs' definitions independently of the
Spark code (JSON path functions instead of typed payload casts, regular
expressions instead of casts) and are used by the tests to check the Spark
jobs; nothing in the library executes them.
"""

from __future__ import annotations

from touchline.functions.parsing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _miss(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _int(c: str) -> str:
    dbl = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS BIGINT) "
        f"WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"AND {dbl} = floor({dbl}) THEN TRY_CAST({dbl} AS BIGINT) END"
    )


def _dbl(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def _ts(c: str) -> str:
    norm = (
        f"substr({c}, 1, 10) || ' ' || substr({c}, 12, 5) || "
        f"CASE WHEN substr({c}, 17, 1) = ':' THEN substr({c}, 17, 3) ELSE ':00' END || "
        f"CASE WHEN right({c}, 1) = 'Z' THEN '+00:00' ELSE right({c}, 6) END"
    )
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})') "
        f"THEN (try_strptime({norm}, '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') END"
    )


def _usable(status: str = "http_status", body: str = "body") -> str:
    return f"(CASE WHEN {status} = 200 AND json_valid({body}) THEN json_type({body}) = 'OBJECT' ELSE false END)"


GAME_COLS = ["game_id", "date", "team_id", "opponent_id", "is_home", "team_score", "opponent_score",
             "venue_id", "venue_name", "season", "seasontype", "week"]
REQUIRED = GAME_COLS[:7]
INT_COLS = [c for c in GAME_COLS if c not in ("date", "venue_name")]

# Feed events flattened to two text rows each (home row, then away row).
FEED_ROWS = f"""
feed_ok AS (
  SELECT response_id, season, seasontype, week, body FROM scoreboard_feed WHERE {_usable()}
),
feed_ev AS (
  SELECT response_id, season, seasontype, week,
         unnest(json_extract(body, '$.events[*]')) AS e,
         generate_subscripts(json_extract(body, '$.events[*]'), 1) - 1 AS event_index
  FROM feed_ok
),
feed_comp AS (
  SELECT response_id, event_index, season, seasontype, week,
         json_extract_string(e, '$.id') AS game_id,
         json_extract_string(e, '$.date') AS date,
         json_extract_string(e, '$.competitions[0].venue.id') AS venue_id,
         coalesce(nullif(json_extract_string(e, '$.competitions[0].venue.fullName'), ''),
                  json_extract_string(e, '$.competitions[0].venue.name')) AS venue_name,
         json_extract(e, '$.competitions[0].competitors[*]') AS cs
  FROM feed_ev
  WHERE json_type(e) = 'OBJECT'
    AND json_type(json_extract(e, '$.competitions[0]')) = 'OBJECT'
    AND len(json_extract(e, '$.competitions[0].competitors[*]')) >= 2
),
feed_sides AS (
  SELECT *,
         coalesce(list_filter(cs, lambda c: json_extract_string(c, '$.homeAway') = 'home')[-1], cs[1]) AS h,
         coalesce(list_filter(cs, lambda c: json_extract_string(c, '$.homeAway') = 'away')[-1], cs[2]) AS a
  FROM feed_comp
),
feed_rows AS (
  SELECT response_id, CAST(event_index AS INTEGER) AS event_index, game_id, date,
         json_extract_string(h, '$.team.id') AS team_id, json_extract_string(a, '$.team.id') AS opponent_id,
         '1' AS is_home, json_extract_string(h, '$.score') AS team_score,
         json_extract_string(a, '$.score') AS opponent_score, venue_id, venue_name,
         CAST(season AS VARCHAR) AS season, CAST(seasontype AS VARCHAR) AS seasontype, CAST(week AS VARCHAR) AS week
  FROM feed_sides
  UNION ALL
  SELECT response_id, CAST(event_index AS INTEGER), game_id, date,
         json_extract_string(a, '$.team.id'), json_extract_string(h, '$.team.id'),
         '0', json_extract_string(a, '$.score'), json_extract_string(h, '$.score'), venue_id, venue_name,
         CAST(season AS VARCHAR), CAST(seasontype AS VARCHAR), CAST(week AS VARCHAR)
  FROM feed_sides
)"""

# Archive then feed, in input order, with missing tokens blanked.
RAW_GAMES = f"""
archive AS (
  SELECT row_number() OVER () AS pos, * FROM scoreboard_raw
),
raw_games AS (
  SELECT 0 AS src, pos, 0 AS sub, 0 AS side, {", ".join(GAME_COLS)} FROM archive
  UNION ALL
  SELECT 1, response_id, event_index, 1 - CAST(is_home AS INTEGER), {", ".join(GAME_COLS)} FROM feed_rows
),
blank_games AS (
  SELECT src, pos, sub, side, {", ".join(f"{_miss(c)} AS {c}" for c in GAME_COLS)} FROM raw_games
),
typed_games AS (
  SELECT src, pos, sub, side,
         {", ".join((_ts(c) if c == "date" else (c if c == "venue_name" else _int(c))) + f" AS {c}" for c in GAME_COLS)}
  FROM blank_games
),
valid_games AS (
  SELECT * FROM typed_games WHERE {" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)}
),
clean_games AS (
  SELECT * FROM valid_games
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY src, pos, sub, side) = 1
)"""

TEAM_COLS = ["team_id", "team_name", "team_abbreviation", "team_location", "team_color",
             "team_alternate_color", "team_logo"]

TEAMS = f"""
team_ok AS (
  SELECT response_id, json_extract(body, '$.sports[0].leagues[0].teams[*]') AS l FROM team_feed WHERE {_usable()}
),
team_rows AS (
  SELECT response_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS team_index, unnest(l) AS t FROM team_ok
),
raw_teams AS (
  SELECT response_id, team_index,
         json_extract_string(t, '$.team.id') AS team_id,
         json_extract_string(t, '$.team.displayName') AS team_name,
         json_extract_string(t, '$.team.abbreviation') AS team_abbreviation,
         json_extract_string(t, '$.team.location') AS team_location,
         json_extract_string(t, '$.team.color') AS team_color,
         json_extract_string(t, '$.team.alternateColor') AS team_alternate_color,
         json_extract_string(t, '$.team.logos[0].href') AS team_logo
  FROM team_rows
),
blank_teams AS (
  SELECT response_id, team_index, {", ".join(f"{_miss(c)} AS {c}" for c in TEAM_COLS)} FROM raw_teams
),
clean_teams AS (
  SELECT {_int("team_id")} AS team_id, {", ".join(TEAM_COLS[1:])}, response_id, team_index FROM blank_teams
  WHERE {_int("team_id")} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_int("team_id")} ORDER BY response_id, team_index) = 1
)"""

VENUE_COLS = ["venue_id", "venue_name", "venue_city", "venue_state", "venue_zip", "venue_capacity",
              "venue_grass", "venue_lat", "venue_lon", "timezone"]

VENUES = f"""
venue_ok AS (
  SELECT response_id, json_extract(body, '$.items[*]') AS l FROM venue_index WHERE {_usable()}
),
venue_items AS (
  SELECT response_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS item_index, unnest(l) AS item FROM venue_ok
),
venue_refs AS (
  SELECT response_id, item_index,
         CASE WHEN json_type(item) = 'VARCHAR' THEN nullif(json_extract_string(item, '$'), '')
              WHEN json_type(item) = 'OBJECT' THEN json_extract_string(item, '$."$ref"') END AS url,
         CASE WHEN json_type(item) = 'OBJECT' AND json_extract_string(item, '$."$ref"') IS NULL
                   AND len(json_keys(item)) > 0 THEN item END AS doc
  FROM venue_items
),
page_ok AS (
  SELECT url, CAST(body AS JSON) AS page FROM venue_pages WHERE {_usable()}
),
venue_docs AS (
  SELECT response_id, item_index, doc FROM venue_refs WHERE doc IS NOT NULL
  UNION ALL
  SELECT r.response_id, r.item_index, p.page FROM venue_refs r JOIN page_ok p ON r.url = p.url
),
venue_raw0 AS (
  SELECT response_id, item_index,
         json_extract_string(doc, '$.id') AS venue_id,
         coalesce(nullif(json_extract_string(doc, '$.fullName'), ''), json_extract_string(doc, '$.name')) AS venue_name,
         json_extract_string(doc, '$.address.city') AS venue_city,
         json_extract_string(doc, '$.address.state') AS venue_state,
         json_extract_string(doc, '$.address.zipCode') AS venue_zip,
         json_extract_string(doc, '$.capacity') AS venue_capacity,
         CASE WHEN json_type(doc, '$.grass') = 'BOOLEAN' THEN CAST(json_extract_string(doc, '$.grass') AS BOOLEAN) END AS venue_grass,
         json_extract_string(doc, '$.geo.latitude') AS venue_lat,
         json_extract_string(doc, '$.geo.longitude') AS venue_lon
  FROM venue_docs
),
zones AS (
  SELECT latitude, longitude, arg_max(json_extract_string(body, '$.timezone'), fetched_at) AS zone
  FROM zone_lookups WHERE {_usable()} AND json_type(body, '$.timezone') = 'VARCHAR'
  GROUP BY latitude, longitude
),
venue_tz AS (
  SELECT DISTINCT {_dbl("venue_lat")} AS lat, {_dbl("venue_lon")} AS lon FROM venue_raw0
  WHERE {_dbl("venue_lat")} IS NOT NULL AND {_dbl("venue_lon")} IS NOT NULL
),
venue_timezones AS (
  SELECT t.lat AS venue_lat, t.lon AS venue_lon, z.zone AS timezone
  FROM venue_tz t LEFT JOIN zones z ON t.lat = z.latitude AND t.lon = z.longitude
),
raw_venues AS (
  SELECT v.*, tz.timezone FROM venue_raw0 v
  LEFT JOIN venue_timezones tz ON {_dbl("v.venue_lat")} = tz.venue_lat AND {_dbl("v.venue_lon")} = tz.venue_lon
),
clean_venues AS (
  SELECT {_int(_miss("venue_id"))} AS venue_id, {_miss("venue_name")} AS venue_name,
         {_miss("venue_city")} AS venue_city, {_miss("venue_state")} AS venue_state, {_miss("venue_zip")} AS venue_zip,
         {_int(_miss("venue_capacity"))} AS venue_capacity, venue_grass,
         {_dbl(_miss("venue_lat"))} AS venue_lat, {_dbl(_miss("venue_lon"))} AS venue_lon, {_miss("timezone")} AS timezone
  FROM raw_venues
  WHERE {_int(_miss("venue_id"))} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_int(_miss("venue_id"))} ORDER BY response_id, item_index) = 1
)"""

UNIFIED = """
unified AS (
  SELECT g.game_id, g.date, g.team_id, g.opponent_id, g.is_home, g.team_score, g.opponent_score, g.venue_id,
         g.venue_name AS venue_name_x, g.season, g.seasontype, g.week,
         t.team_name AS team_team_name, t.team_abbreviation AS team_team_abbreviation,
         t.team_location AS team_team_location, t.team_color AS team_team_color,
         t.team_alternate_color AS team_team_alternate_color, t.team_logo AS team_team_logo,
         o.team_name AS opp_team_name, o.team_abbreviation AS opp_team_abbreviation,
         o.team_location AS opp_team_location, o.team_color AS opp_team_color,
         o.team_alternate_color AS opp_team_alternate_color, o.team_logo AS opp_team_logo,
         v.venue_name AS venue_name_y, v.venue_city, v.venue_state, v.venue_zip, v.venue_capacity, v.venue_grass,
         v.venue_lat, v.venue_lon, v.timezone,
         g.src, g.pos, g.sub, g.side
  FROM clean_games g
  LEFT JOIN clean_teams t ON g.team_id = t.team_id
  LEFT JOIN clean_teams o ON g.opponent_id = o.team_id
  LEFT JOIN clean_venues v ON g.venue_id = v.venue_id
),
outcomes AS (
  SELECT *, team_score - opponent_score AS point_diff,
         CAST(CASE WHEN team_score - opponent_score > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_win
  FROM unified
),
filtered AS (
  SELECT * FROM outcomes WHERE season IS NOT NULL AND seasontype IS NOT NULL AND week IS NOT NULL
),
reps AS (
  SELECT * FROM clean_games
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY CASE WHEN is_home = 1 THEN 0 ELSE 1 END, team_id) = 1
)"""

UNIFIED_COLS = (
    "game_id, date, team_id, opponent_id, is_home, team_score, opponent_score, venue_id, venue_name_x, season, "
    "seasontype, week, team_team_name, team_team_abbreviation, team_team_location, team_team_color, "
    "team_team_alternate_color, team_team_logo, opp_team_name, opp_team_abbreviation, opp_team_location, "
    "opp_team_color, opp_team_alternate_color, opp_team_logo, venue_name_y, venue_city, venue_state, venue_zip, "
    "venue_capacity, venue_grass, venue_lat, venue_lon, timezone"
)

ALL = "WITH " + ",".join([FEED_ROWS, RAW_GAMES, TEAMS, VENUES, UNIFIED]) + "\n"

_QUERIES = {
    "ingest_scoreboard_feed": "SELECT * FROM feed_rows",
    "ingest_team_feed": "SELECT * FROM raw_teams",
    "ingest_venue_feed": f"SELECT response_id, item_index, {', '.join(VENUE_COLS)} FROM raw_venues",
    "venue_timezones": "SELECT * FROM venue_timezones",
    "clean_scoreboard": f"SELECT {', '.join(GAME_COLS)} FROM clean_games",
    "clean_teams": f"SELECT {', '.join(TEAM_COLS)} FROM clean_teams",
    "clean_venues": f"SELECT {', '.join(VENUE_COLS)} FROM clean_venues",
    "build_unified": f"SELECT {UNIFIED_COLS} FROM unified",
    "team_game_outcomes": f"SELECT {UNIFIED_COLS}, point_diff, is_win FROM outcomes",
    "filtered_team_games": f"SELECT {UNIFIED_COLS}, point_diff, is_win FROM filtered",
    "preview_rows": f"""SELECT {UNIFIED_COLS}, point_diff, is_win FROM filtered
        ORDER BY src, pos, sub, side LIMIT 200""",
    "contract_violations": f"""
        SELECT 'scoreboard' AS table_name, 'required_column' AS check, c AS column_name, 0 AS violations
          FROM unnest(['game_id','date','team_id','opponent_id','is_home','team_score','opponent_score']) t(c)
        UNION ALL SELECT 'teams', 'required_column', c, 0 FROM unnest(['team_id','team_name']) t(c)
        UNION ALL SELECT 'venues', 'required_column', c, 0 FROM unnest(['venue_id','venue_name']) t(c)
        UNION ALL SELECT 'scoreboard', 'non_null', c, n FROM (SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in REQUIRED)} FROM blank_games)
          UNPIVOT (n FOR c IN ({", ".join(REQUIRED)}))
        UNION ALL SELECT 'teams', 'non_null', c, n FROM (SELECT count(*) FILTER (WHERE team_id IS NULL) AS team_id,
          count(*) FILTER (WHERE team_name IS NULL) AS team_name FROM blank_teams) UNPIVOT (n FOR c IN (team_id, team_name))
        UNION ALL SELECT 'venues', 'non_null', c, n FROM (SELECT count(*) FILTER (WHERE {_miss("venue_id")} IS NULL) AS venue_id,
          count(*) FILTER (WHERE {_miss("venue_name")} IS NULL) AS venue_name FROM raw_venues) UNPIVOT (n FOR c IN (venue_id, venue_name))""",
    "headline_kpis": """SELECT count(*) AS games, avg(team_score) AS avg_pts_for, avg(opponent_score) AS avg_pts_against,
        avg(is_win) AS win_rate FROM filtered""",
    "weekly_points_for": "SELECT week, avg(team_score) AS avg_points_for FROM filtered GROUP BY week ORDER BY week",
    "weekly_points_allowed": "SELECT week, avg(opponent_score) AS avg_points_allowed FROM filtered GROUP BY week ORDER BY week",
    "league_scoring_trend": "SELECT week, avg(team_score) AS avg_points FROM filtered GROUP BY week ORDER BY week",
    "offense_vs_defense": """SELECT team_team_name, avg(team_score) AS points_for, avg(opponent_score) AS points_allowed
        FROM filtered WHERE team_team_name IS NOT NULL GROUP BY team_team_name""",
    "home_away_scoring": """SELECT 'home' AS side, avg(team_score) FILTER (WHERE is_home = 1) AS avg_points FROM filtered
        UNION ALL SELECT 'away', avg(team_score) FILTER (WHERE is_home = 0) FROM filtered""",
    "team_rankings": """SELECT team_team_name, count(team_score) AS games, avg(team_score) AS avg_points,
        avg(opponent_score) AS avg_allowed, avg(is_win) AS win_rate, avg(team_score) - avg(opponent_score) AS point_diff
        FROM filtered WHERE team_team_name IS NOT NULL GROUP BY team_team_name
        ORDER BY point_diff DESC NULLS LAST, team_team_name""",
    "team_summary": """SELECT team_team_name, count(*) AS games, avg(team_score) AS avg_points_for,
        avg(opponent_score) AS avg_points_against, avg(is_win) AS win_rate, avg(point_diff) AS avg_point_diff
        FROM filtered WHERE team_team_name IS NOT NULL GROUP BY team_team_name
        ORDER BY win_rate DESC NULLS LAST, avg_point_diff DESC NULLS LAST, team_team_name""",
    "home_road_splits": """SELECT team_team_name, CASE WHEN is_home = 1 THEN 'home' ELSE 'away' END AS side,
        count(*) AS games, avg(team_score) AS avg_points_for, avg(opponent_score) AS avg_points_against,
        avg(is_win) AS win_rate FROM filtered WHERE team_team_name IS NOT NULL AND is_home IN (0, 1) GROUP BY 1, 2""",
    "season_scoring_trend": """SELECT season, seasontype, count(*) AS games, avg(team_score) AS avg_points,
        avg(is_win) FILTER (WHERE is_home = 1) AS home_win_rate FROM filtered GROUP BY 1, 2 ORDER BY 1, 2""",
    "season_week_bounds": """SELECT min(season) AS season_min, max(season) AS season_max,
        min(week) FILTER (WHERE season IS NOT NULL AND seasontype IS NOT NULL) AS week_min,
        max(week) FILTER (WHERE season IS NOT NULL AND seasontype IS NOT NULL) AS week_max FROM outcomes""",
    "filter_options": """SELECT DISTINCT 'season' AS option, CAST(season AS VARCHAR) AS value FROM outcomes WHERE season IS NOT NULL
        UNION SELECT DISTINCT 'seasontype', CAST(seasontype AS VARCHAR) FROM outcomes WHERE season IS NOT NULL AND seasontype IS NOT NULL
        UNION SELECT DISTINCT 'week', CAST(week AS VARCHAR) FROM outcomes WHERE season IS NOT NULL AND seasontype IS NOT NULL AND week IS NOT NULL
        UNION SELECT DISTINCT 'team', team_team_name FROM outcomes WHERE team_team_name IS NOT NULL""",
    "season_row_counts": f"""SELECT season, count(*) AS rows FROM (SELECT {_int(_miss("season"))} AS season FROM raw_games)
        WHERE season IS NOT NULL GROUP BY season ORDER BY rows DESC, season""",
    "season_standings": """SELECT season, seasontype, team_id, count(*) AS games,
        count(*) FILTER (WHERE team_score > opponent_score) AS wins,
        count(*) FILTER (WHERE team_score < opponent_score) AS losses,
        count(*) FILTER (WHERE team_score = opponent_score) AS ties,
        sum(team_score) AS points_for, sum(opponent_score) AS points_against
        FROM clean_games WHERE season IS NOT NULL AND seasontype IS NOT NULL GROUP BY 1, 2, 3""",
    "head_to_head_records": """SELECT least(team_id, opponent_id) AS team_low, greatest(team_id, opponent_id) AS team_high,
        count(*) AS games,
        count(*) FILTER (WHERE (CASE WHEN team_id < opponent_id THEN team_score ELSE opponent_score END)
                             > (CASE WHEN team_id < opponent_id THEN opponent_score ELSE team_score END)) AS team_low_wins,
        count(*) FILTER (WHERE (CASE WHEN team_id < opponent_id THEN team_score ELSE opponent_score END)
                             < (CASE WHEN team_id < opponent_id THEN opponent_score ELSE team_score END)) AS team_high_wins,
        count(*) FILTER (WHERE team_score = opponent_score) AS ties,
        sum(CASE WHEN team_id < opponent_id THEN team_score ELSE opponent_score END) AS team_low_points,
        sum(CASE WHEN team_id < opponent_id THEN opponent_score ELSE team_score END) AS team_high_points
        FROM reps WHERE team_id <> opponent_id GROUP BY 1, 2""",
    "venue_scoring": """SELECT venue_id, max(venue_name_y) AS venue_name_y, count(DISTINCT game_id) AS games,
        avg(team_score) FILTER (WHERE is_home = 1) AS avg_home_points,
        avg(team_score) FILTER (WHERE is_home = 0) AS avg_away_points,
        avg(is_win) FILTER (WHERE is_home = 1) AS home_win_rate
        FROM outcomes WHERE venue_id IS NOT NULL GROUP BY venue_id""",
    "game_pair_anomalies": """SELECT game_id, rows, anomaly FROM (
        SELECT game_id, count(*) AS rows,
          CASE WHEN count(*) > 2 THEN 'extra_rows'
               WHEN count(*) FILTER (WHERE team_id = opponent_id) > 0 THEN 'self_match'
               WHEN count(*) = 1 THEN 'single_row'
               WHEN NOT (min(is_home) = 0 AND max(is_home) = 1
                         AND arg_min(team_id, is_home) = arg_max(opponent_id, is_home)
                         AND arg_max(team_id, is_home) = arg_min(opponent_id, is_home)
                         AND arg_min(team_score, is_home) = arg_max(opponent_score, is_home)
                         AND arg_max(team_score, is_home) = arg_min(opponent_score, is_home)) THEN 'mismatch'
          END AS anomaly
        FROM clean_games GROUP BY game_id) WHERE anomaly IS NOT NULL""",
    "join_match_rates": """SELECT join_name, fact_rows, key_nulls, matched,
        CASE WHEN fact_rows - key_nulls > 0 THEN matched / (fact_rows - key_nulls) END AS match_rate FROM (
        SELECT 'team' AS join_name, count(*) AS fact_rows, count(*) FILTER (WHERE g.team_id IS NULL) AS key_nulls,
               count(t.team_id) AS matched FROM clean_games g LEFT JOIN clean_teams t ON g.team_id = t.team_id
        UNION ALL
        SELECT 'opponent', count(*), count(*) FILTER (WHERE g.opponent_id IS NULL), count(t.team_id)
        FROM clean_games g LEFT JOIN clean_teams t ON g.opponent_id = t.team_id
        UNION ALL
        SELECT 'venue', count(*), count(*) FILTER (WHERE g.venue_id IS NULL), count(v.venue_id)
        FROM clean_games g LEFT JOIN clean_venues v ON g.venue_id = v.venue_id)""",
    "unmatched_keys": """SELECT 'team' AS role, team_id AS key_id, count(*) AS rows, min(season) AS first_season,
        max(season) AS last_season FROM clean_games WHERE team_id NOT IN (SELECT team_id FROM clean_teams) GROUP BY 2
        UNION ALL SELECT 'opponent', opponent_id, count(*), min(season), max(season) FROM clean_games
        WHERE opponent_id NOT IN (SELECT team_id FROM clean_teams) GROUP BY 2
        UNION ALL SELECT 'venue', venue_id, count(*), min(season), max(season) FROM clean_games
        WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM clean_venues) GROUP BY 2""",
    "venue_name_drift": """SELECT venue_id, venue_name_x, venue_name_y, count(*) AS rows, min(season) AS first_season,
        max(season) AS last_season FROM unified
        WHERE venue_name_x IS NOT NULL AND venue_name_y IS NOT NULL AND venue_name_x <> venue_name_y GROUP BY 1, 2, 3""",
    "team_name_collisions": """SELECT c.team_name, c.team_ids, c.min_team_id, c.max_team_id,
        coalesce(u.n, 0) AS unified_rows FROM (
          SELECT team_name, count(DISTINCT team_id) AS team_ids, min(team_id) AS min_team_id, max(team_id) AS max_team_id
          FROM clean_teams WHERE team_name IS NOT NULL GROUP BY team_name HAVING count(DISTINCT team_id) >= 2) c
        LEFT JOIN (SELECT team_team_name, count(*) AS n FROM unified GROUP BY 1) u ON c.team_name = u.team_team_name""",
    "strength_of_schedule": """SELECT g.team_id, count(*) AS games, avg(r.rate) AS opponent_win_rate
        FROM clean_games g LEFT JOIN (
          SELECT team_id, avg(CASE WHEN team_score > opponent_score THEN 1.0 ELSE 0.0 END) AS rate
          FROM clean_games WHERE team_id <> opponent_id GROUP BY team_id) r ON g.opponent_id = r.team_id
        WHERE g.team_id <> g.opponent_id GROUP BY g.team_id""",
    "rolling_team_form": """SELECT game_id, team_id,
        row_number() OVER (PARTITION BY team_id ORDER BY date, game_id) AS game_number,
        CAST(count(*) OVER w AS INTEGER) AS window_games,
        avg(team_score - opponent_score) OVER w AS last5_point_diff,
        CAST(sum(CASE WHEN team_score > opponent_score THEN 1 ELSE 0 END) OVER w AS INTEGER) AS last5_wins
        FROM clean_games
        WINDOW w AS (PARTITION BY team_id ORDER BY date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)""",
    "conflicting_refetches": f"""SELECT game_id, team_id, count(DISTINCT (team_score, opponent_score)) AS versions,
        count(*) AS fetches,
        arg_min(response_id, (response_id, event_index, 1 - is_home)) AS first_response_id,
        arg_min(team_score, (response_id, event_index, 1 - is_home)) AS first_team_score,
        arg_min(opponent_score, (response_id, event_index, 1 - is_home)) AS first_opponent_score,
        arg_max(response_id, (response_id, event_index, 1 - is_home)) AS last_response_id,
        arg_max(team_score, (response_id, event_index, 1 - is_home)) AS last_team_score,
        arg_max(opponent_score, (response_id, event_index, 1 - is_home)) AS last_opponent_score
        FROM (SELECT response_id, event_index, {_int(_miss("game_id"))} AS game_id, {_int(_miss("team_id"))} AS team_id,
                     {_int(_miss("team_score"))} AS team_score, {_int(_miss("opponent_score"))} AS opponent_score,
                     {_int(_miss("opponent_id"))} AS opponent_id, {_int(_miss("is_home"))} AS is_home,
                     {_ts(_miss("date"))} AS date FROM feed_rows)
        WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND team_score IS NOT NULL AND opponent_score IS NOT NULL
          AND opponent_id IS NOT NULL AND is_home IS NOT NULL AND date IS NOT NULL
        GROUP BY game_id, team_id HAVING count(DISTINCT (team_score, opponent_score)) >= 2""",
    "team_renames": f"""SELECT team_id, count(DISTINCT team_name) AS names,
        arg_min(team_name, (response_id, team_index)) AS first_name,
        arg_min(response_id, (response_id, team_index)) AS first_response_id,
        arg_max(team_name, (response_id, team_index)) AS last_name,
        arg_max(response_id, (response_id, team_index)) AS last_response_id
        FROM (SELECT {_int("team_id")} AS team_id, team_name, response_id, team_index FROM raw_teams)
        WHERE team_id IS NOT NULL AND team_name IS NOT NULL GROUP BY team_id HAVING count(DISTINCT team_name) >= 2""",
    "feed_rejects": f"""SELECT 'scoreboard_feed' AS source, CAST(response_id AS VARCHAR) AS ref, http_status,
          CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status' ELSE 'not_json' END AS reason
          FROM scoreboard_feed WHERE NOT coalesce({_usable()}, false)
        UNION ALL SELECT 'team_feed', CAST(response_id AS VARCHAR), http_status,
          CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status' ELSE 'not_json' END
          FROM team_feed WHERE NOT coalesce({_usable()}, false)
        UNION ALL SELECT 'venue_index', CAST(response_id AS VARCHAR), http_status,
          CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status' ELSE 'not_json' END
          FROM venue_index WHERE NOT coalesce({_usable()}, false)
        UNION ALL SELECT 'venue_pages', u.url, p.http_status,
          CASE WHEN p.url IS NULL THEN 'missing' WHEN p.http_status IS DISTINCT FROM 200 THEN 'http_status' ELSE 'not_json' END
          FROM (SELECT DISTINCT url FROM venue_refs WHERE url IS NOT NULL) u LEFT JOIN venue_pages p ON u.url = p.url
          WHERE p.url IS NULL OR NOT coalesce({_usable("p.http_status", "p.body")}, false)""",
    "feed_coverage": f"""SELECT l.league, g.season, 2::BIGINT AS seasontype, w.week,
          count(f.response_id) AS responses,
          count(f.response_id) FILTER (WHERE {_usable("f.http_status", "f.body")}) AS usable,
          coalesce(sum(CASE WHEN {_usable("f.http_status", "f.body")} THEN coalesce(json_array_length(CASE WHEN json_valid(f.body) THEN f.body END, '$.events'), 0) ELSE 0 END), 0) AS events,
          max(f.fetched_at) AS last_fetched_at
        FROM (SELECT DISTINCT league FROM scoreboard_feed) l
        CROSS JOIN (SELECT range::BIGINT AS season FROM range(2020, 2026)) g
        CROSS JOIN (SELECT range::BIGINT AS week FROM range(1, 18)) w
        LEFT JOIN scoreboard_feed f ON f.league = l.league AND f.season = g.season AND f.seasontype = 2 AND f.week = w.week
        GROUP BY 1, 2, 3, 4""",
    "clean_run_metrics": f"""
        SELECT 'scoreboard' AS table_name, (SELECT count(*) FROM raw_games) AS raw_rows, 12 AS raw_columns,
               (SELECT count(*) FROM raw_games) - (SELECT count(*) FROM valid_games) AS dropped_rows_missing_required_values,
               (SELECT count(*) FROM valid_games) - (SELECT count(*) FROM clean_games) AS dropped_duplicate_rows,
               (SELECT count(*) FROM clean_games) AS clean_rows
        UNION ALL
        SELECT 'teams', (SELECT count(*) FROM raw_teams), 7,
               (SELECT count(*) FROM blank_teams WHERE {_int("team_id")} IS NULL),
               (SELECT count(*) FROM blank_teams WHERE {_int("team_id")} IS NOT NULL) - (SELECT count(*) FROM clean_teams),
               (SELECT count(*) FROM clean_teams)
        UNION ALL
        SELECT 'venues', (SELECT count(*) FROM raw_venues), 10,
               (SELECT count(*) FROM raw_venues WHERE {_int(_miss("venue_id"))} IS NULL),
               (SELECT count(*) FROM raw_venues WHERE {_int(_miss("venue_id"))} IS NOT NULL) - (SELECT count(*) FROM clean_venues),
               (SELECT count(*) FROM clean_venues)""",
    "late_responses": f"""SELECT response_id, league, season, seasontype, week, fetched_at, last_event_date,
          (epoch_us(fetched_at) - epoch_us(last_event_date)) / 3600000000.0 AS lag_hours
        FROM (SELECT response_id, league, season, seasontype, week, fetched_at,
                     list_max(list_transform(json_extract(CASE WHEN {_usable()} THEN body END, '$.events[*]'),
                       lambda e: {_ts("json_extract_string(e, '$.date')")})) AS last_event_date
              FROM scoreboard_feed WHERE {_usable()})
        WHERE last_event_date IS NOT NULL
          AND (epoch_us(fetched_at) - epoch_us(last_event_date)) / 3600000000.0 > 168""",
    "validate_unified": """SELECT c.check, c.column_name, c.violations, bool_and(c.violations = 0) OVER () AS passed,
          n.rows AS row_count, 33 AS column_count FROM (
          SELECT 'non_empty' AS check, '*' AS column_name, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS violations FROM unified
          UNION ALL SELECT 'required_column', unnest(['game_id','date','team_id','opponent_id','is_home','team_score',
                          'opponent_score','season','seasontype','week']), 0
          UNION ALL SELECT 'non_null', 'team_score', count(*) FILTER (WHERE team_score IS NULL) FROM unified
          UNION ALL SELECT 'non_null', 'opponent_score', count(*) FILTER (WHERE opponent_score IS NULL) FROM unified
          UNION ALL SELECT 'range', 'week', count(*) FILTER (WHERE week IS NULL OR week NOT BETWEEN 1 AND 18) FROM unified
        ) c CROSS JOIN (SELECT count(*) AS rows FROM unified) n""",
}


def statements() -> dict[str, str]:
    """Self-contained DuckDB SQL per job name."""
    return {name: ALL + q for name, q in _QUERIES.items()}
