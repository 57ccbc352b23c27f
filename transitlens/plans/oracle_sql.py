"""DuckDB statements of what the exact jobs return, used by the test suite.

Each constant is plain SQL over the project's tables registered as views
under their own names.  They restate the jobs' definitions independently of
the Spark plans: cells are read with the same decimal rule, the weekly layout
comes from the export's column names, and nearest centres are found by
brute force over every (row, centre) pair.  Pieces shared by several
statements are composed below as text.
"""

from __future__ import annotations

# A cell as a finite decimal number, else NULL (DuckDB regular expression).
_NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def _num(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_NUMBER}') AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    )


def _count(c: str) -> str:
    return f"coalesce({_num(c)}, 0.0)"


_DAY_OF = (
    "CASE split_part(column_name, '_', 1) WHEN 'mon' THEN 0 WHEN 'tue' THEN 1 WHEN 'wed' THEN 2 "
    "WHEN 'thu' THEN 3 WHEN 'fri' THEN 4 WHEN 'sat' THEN 5 WHEN 'sun' THEN 6 END"
)

# Export rows numbered, the slot layout, and every cell cleaned in long form.
_EXPORT = f"""
cw AS (SELECT row_number() OVER () AS rid, * FROM card_week),
layout AS (
  SELECT CAST(ordinal_position - 2 AS INTEGER) AS pos, column_name,
         CAST({_DAY_OF} AS INTEGER) AS day,
         CAST(split_part(column_name, '_', 2) AS INTEGER) AS hour
  FROM information_schema.columns
  WHERE table_name = 'card_week' AND ordinal_position > 1),
cells AS (SELECT * FROM cw UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (rid, cardId))))),
clean AS (
  SELECT c.rid, c.cardId AS card_id, l.pos, l.day, l.hour, {_count('c.cell')} AS x
  FROM cells c JOIN layout l USING (column_name)),
grid AS (SELECT CAST(d.range AS INTEGER) AS day, CAST(h.range AS INTEGER) AS hour FROM range(7) d, range(24) h)
"""

# Nearest reference centre of every export row, by brute force.
_ASSIGNED = _EXPORT + """,
cen AS (SELECT centre_id, CAST(generate_subscripts(centre, 1) - 1 AS INTEGER) AS pos, unnest(centre) AS c
        FROM segment_centres),
dist AS (
  SELECT k.rid, s.centre_id, sum((k.x - s.c) * (k.x - s.c)) AS d
  FROM clean k JOIN cen s ON k.pos = s.pos GROUP BY k.rid, s.centre_id),
ranked AS (SELECT rid, centre_id, d, row_number() OVER (PARTITION BY rid ORDER BY d, centre_id) AS rn FROM dist),
assigned AS (
  SELECT r.rid, w.cardId AS card_id, CAST(r.centre_id AS INTEGER) AS cluster, r.d AS distance
  FROM ranked r JOIN cw w ON w.rid = r.rid WHERE r.rn = 1),
seg AS (
  SELECT a.cluster, k.pos, k.day, k.hour, count(*) AS n, sum(k.x) AS total
  FROM assigned a JOIN clean k ON k.rid = a.rid GROUP BY a.cluster, k.pos, k.day, k.hour)
"""

CARD_SLOT_LAYOUT_SQL = f"WITH {_EXPORT} SELECT pos, column_name, day, hour FROM layout"

CARD_WEEK_LONG_SQL = f"""WITH {_EXPORT}
SELECT w.cardId AS card_id, g.day, g.hour, coalesce(k.x, 0.0) AS trips
FROM cw w CROSS JOIN grid g LEFT JOIN clean k ON k.rid = w.rid AND k.day = g.day AND k.hour = g.hour"""

CARD_WEEK_DIRTY_CELLS_SQL = f"""WITH {_EXPORT}
SELECT l.pos, l.column_name,
  CAST(count(*) FILTER (WHERE c.cell IS NULL) AS BIGINT) AS null_cells,
  CAST(count(*) FILTER (WHERE trim(c.cell) = '') AS BIGINT) AS empty_cells,
  CAST(count(*) FILTER (WHERE c.cell IS NOT NULL AND trim(c.cell) <> '' AND {_num('c.cell')} IS NULL) AS BIGINT) AS bad_cells,
  CAST(count(*) FILTER (WHERE {_num('c.cell')} IS NOT NULL) AS BIGINT) AS number_cells
FROM cells c JOIN layout l USING (column_name) GROUP BY l.pos, l.column_name"""

CARD_WEEK_DUPLICATES_SQL = """WITH variants AS (SELECT *, count(*) AS n FROM card_week WHERE cardId IS NOT NULL GROUP BY ALL)
SELECT cardId AS card_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS variants
FROM variants GROUP BY cardId HAVING sum(n) > 1"""

CARD_WEEK_PROFILE_SQL = f"""WITH {_EXPORT},
tot AS (SELECT day, hour, sum(x) AS total FROM clean GROUP BY day, hour)
SELECT g.day, g.hour, coalesce(t.total, 0.0) AS total,
       coalesce(t.total, 0.0) / (SELECT count(*) FROM card_week) AS mean
FROM grid g LEFT JOIN tot t USING (day, hour)"""

SEGMENT_ASSIGN_SQL = f"WITH {_ASSIGNED} SELECT card_id, cluster, distance FROM assigned"

SEGMENT_COST_SQL = f"WITH {_ASSIGNED} SELECT CAST(count(*) AS BIGINT) AS n, sum(distance) AS wssse FROM assigned"

SEGMENT_SIZES_SQL = f"WITH {_ASSIGNED} SELECT cluster, CAST(count(*) AS BIGINT) AS n FROM assigned GROUP BY cluster"

SEGMENT_SIZES_TSV_SQL = f"""WITH {_ASSIGNED}
SELECT CAST(cluster AS VARCHAR) || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM assigned GROUP BY cluster"""

SEGMENT_SLOT_TOTALS_SQL = f"WITH {_ASSIGNED} SELECT cluster, pos, total FROM seg"

SEGMENT_SLOT_MEANS_SQL = f"WITH {_ASSIGNED} SELECT cluster, CAST(n AS BIGINT) AS n, pos, total / n AS mean FROM seg"

SEGMENT_SLOT_SHARES_SQL = f"""WITH {_ASSIGNED},
m AS (SELECT cluster, pos, total / n AS mean FROM seg)
SELECT cluster, pos, CASE WHEN sum(mean) OVER (PARTITION BY cluster) = 0 THEN NULL
                          ELSE mean / sum(mean) OVER (PARTITION BY cluster) END AS share
FROM m"""

SEGMENT_PROFILES_SQL = f"""WITH {_ASSIGNED},
sizes AS (SELECT cluster, count(*) AS n FROM assigned GROUP BY cluster)
SELECT z.cluster, CAST(z.n AS BIGINT) AS n, g.day, g.hour, coalesce(s.total / z.n, 0.0) AS value
FROM sizes z CROSS JOIN grid g LEFT JOIN seg s ON s.cluster = z.cluster AND s.day = g.day AND s.hour = g.hour"""

NONZERO_SEGMENT_CARDS_SQL = f"WITH {_ASSIGNED} SELECT card_id, cluster FROM assigned WHERE cluster > 0"

CENTRE_WEEK_GRID_SQL = f"""WITH {_EXPORT},
cen AS (SELECT centre_id, CAST(generate_subscripts(centre, 1) - 1 AS INTEGER) AS pos, unnest(centre) AS c
        FROM segment_centres),
placed AS (SELECT c.centre_id, l.day, l.hour, c.c FROM cen c JOIN layout l ON l.pos = c.pos)
SELECT CAST(s.centre_id AS INTEGER) AS cluster, g.day, g.hour, coalesce(p.c, 0.0) AS value
FROM segment_centres s CROSS JOIN grid g
LEFT JOIN placed p ON p.centre_id = s.centre_id AND p.day = g.day AND p.hour = g.hour"""

# --- tap feed ---------------------------------------------------------------

_ENTRIES = """
entries AS (
  SELECT DISTINCT tap_id, card_id, CAST(isodow(tap_ts) - 1 AS INTEGER) AS day, CAST(hour(tap_ts) AS INTEGER) AS hour
  FROM card_taps WHERE card_id IS NOT NULL AND lower(trim(direction)) = 'in')
"""

TAP_ACTIVITY_PIVOT_SQL = f"""WITH {_ENTRIES}
SELECT card_id, day, hour, CAST(count(DISTINCT tap_id) AS BIGINT) AS trips FROM entries GROUP BY card_id, day, hour"""

TAP_DEDUP_SQL = """SELECT tap_id, card_id, tap_ts, station_id, line_code, direction, fare_cents, device_id, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY tap_id ORDER BY received_at NULLS FIRST, tap_ts NULLS FIRST,
        card_id NULLS FIRST, station_id NULLS FIRST, line_code NULLS FIRST, direction NULLS FIRST,
        fare_cents NULLS FIRST, device_id NULLS FIRST) AS rn FROM card_taps) WHERE rn = 1"""

BUSIEST_CARDS_SQL = f"""WITH {_ENTRIES},
per_card AS (SELECT card_id, CAST(count(DISTINCT tap_id) AS BIGINT) AS entries FROM entries GROUP BY card_id)
SELECT CAST(row_number() OVER (ORDER BY entries DESC, card_id) AS INTEGER) AS rank_no, card_id, entries
FROM per_card ORDER BY entries DESC, card_id LIMIT 10"""

NETWORK_WEEK_ENTRIES_SQL = f"""WITH {_ENTRIES}
SELECT day, hour, CAST(count(DISTINCT tap_id) AS BIGINT) AS entries, CAST(count(DISTINCT card_id) AS BIGINT) AS cards
FROM entries GROUP BY day, hour"""

TAP_FEED_VALIDATION_SQL = """SELECT check_name, CAST(records AS BIGINT) AS records FROM (
  SELECT 'null_card' AS check_name, count(*) FILTER (WHERE card_id IS NULL) AS records FROM card_taps
  UNION ALL SELECT 'malformed_card', count(*) FILTER (WHERE card_id IS NOT NULL AND NOT regexp_full_match(card_id, '[0-9]{12}')) FROM card_taps
  UNION ALL SELECT 'null_direction', count(*) FILTER (WHERE direction IS NULL) FROM card_taps
  UNION ALL SELECT 'noncanonical_direction', count(*) FILTER (WHERE direction IS NOT NULL AND direction NOT IN ('in', 'out')) FROM card_taps
  UNION ALL SELECT 'null_station', count(*) FILTER (WHERE station_id IS NULL) FROM card_taps
  UNION ALL SELECT 'noncanonical_line', count(*) FILTER (WHERE line_code IS NULL OR NOT regexp_full_match(line_code, 'L[0-9]{2}')) FROM card_taps
  UNION ALL SELECT 'received_before_tap', count(*) FILTER (WHERE received_at < tap_ts) FROM card_taps
  UNION ALL SELECT 'resent', count(*) - count(DISTINCT tap_id) FROM card_taps)"""

_TAP_VECTORS = f"""{_ENTRIES},
{_EXPORT.strip()},
counts AS (
  SELECT e.card_id, l.pos, count(DISTINCT e.tap_id) AS n
  FROM entries e LEFT JOIN layout l ON l.day = e.day AND l.hour = e.hour GROUP BY e.card_id, l.pos),
cards AS (SELECT DISTINCT card_id FROM counts),
cen AS (SELECT centre_id, CAST(generate_subscripts(centre, 1) - 1 AS INTEGER) AS pos, unnest(centre) AS c
        FROM segment_centres),
full_vec AS (
  SELECT k.card_id, s.centre_id, s.pos, coalesce(c.n, 0) AS x, s.c
  FROM cards k CROSS JOIN cen s LEFT JOIN counts c ON c.card_id = k.card_id AND c.pos = s.pos),
tdist AS (SELECT card_id, centre_id, sum((x - c) * (x - c)) AS d FROM full_vec GROUP BY card_id, centre_id),
tap_best AS (
  SELECT card_id, CAST(centre_id AS INTEGER) AS cluster, d AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY d, centre_id) AS rn FROM tdist) WHERE rn = 1)
"""

TAP_SEGMENT_ASSIGN_SQL = f"WITH {_TAP_VECTORS} SELECT card_id, cluster, distance FROM tap_best"

SEGMENT_CROSSTAB_SQL = f"""WITH {_TAP_VECTORS},
xdist AS (
  SELECT k.rid, s.centre_id, sum((k.x - s.c) * (k.x - s.c)) AS d
  FROM clean k JOIN cen s ON k.pos = s.pos GROUP BY k.rid, s.centre_id),
xbest AS (
  SELECT rid, CAST(centre_id AS INTEGER) AS export_cluster FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, centre_id) AS rn FROM xdist) WHERE rn = 1)
SELECT x.export_cluster, t.cluster AS tap_cluster, CAST(count(*) AS BIGINT) AS cards
FROM xbest x JOIN cw w ON w.rid = x.rid JOIN tap_best t ON t.card_id = w.cardId
WHERE w.cardId IS NOT NULL
GROUP BY x.export_cluster, t.cluster"""

SEGMENT_FARE_REVENUE_SQL = f"""WITH {_TAP_VECTORS},
idle AS (
  SELECT CAST(centre_id AS INTEGER) AS cluster FROM segment_centres
  ORDER BY list_sum(list_transform(centre, lambda c: c * c)), centre_id LIMIT 1),
riders AS (SELECT DISTINCT card_id FROM card_taps WHERE card_id IS NOT NULL),
fares AS (
  SELECT card_id, sum(fare_cents) AS fares FROM (
    SELECT DISTINCT card_id, tap_id, fare_cents FROM card_taps
    WHERE lower(trim(direction)) = 'out' AND fare_cents IS NOT NULL) GROUP BY card_id)
SELECT coalesce(b.cluster, (SELECT cluster FROM idle)) AS cluster, CAST(count(*) AS BIGINT) AS cards,
  CAST(coalesce(sum(f.fares), 0) AS BIGINT) AS revenue_cents
FROM riders r LEFT JOIN tap_best b USING (card_id) LEFT JOIN fares f USING (card_id) GROUP BY 1"""

SEGMENT_WEEK_CHANGES_SQL = f"""WITH {_EXPORT.strip()},
entries AS (
  SELECT card_id, CAST(date_trunc('week', tap_ts) AS DATE) AS week, isodow(tap_ts) - 1 AS day, hour(tap_ts) AS hour,
    4 * count(DISTINCT tap_id) AS n
  FROM card_taps WHERE card_id IS NOT NULL AND lower(trim(direction)) = 'in' GROUP BY ALL),
placed AS (SELECT e.card_id, e.week, l.pos, e.n FROM entries e JOIN layout l ON l.day = e.day AND l.hour = e.hour),
cen AS (SELECT centre_id, CAST(generate_subscripts(centre, 1) - 1 AS INTEGER) AS pos, unnest(centre) AS c FROM segment_centres),
dist AS (
  SELECT k.card_id, k.week, s.centre_id, sum((coalesce(p.n, 0) - s.c) * (coalesce(p.n, 0) - s.c)) AS d
  FROM (SELECT DISTINCT card_id, week FROM entries) k CROSS JOIN cen s
  LEFT JOIN placed p ON p.card_id = k.card_id AND p.week = k.week AND p.pos = s.pos GROUP BY ALL),
best AS (
  SELECT card_id, week, CAST(centre_id AS INTEGER) AS cluster FROM dist
  QUALIFY row_number() OVER (PARTITION BY card_id, week ORDER BY d, centre_id) = 1)
SELECT b.week AS week_start, a.cluster AS from_cluster, b.cluster AS to_cluster, CAST(count(*) AS BIGINT) AS cards
FROM best a JOIN best b ON b.card_id = a.card_id AND b.week = a.week + 7 GROUP BY ALL"""

STATION_JOURNEYS_SQL = """WITH moments AS (
  SELECT card_id, tap_ts, count(*) AS taps, min(station_id) AS station, min(direction) AS direction FROM (
    SELECT DISTINCT card_id, tap_ts, station_id, lower(trim(direction)) AS direction FROM card_taps WHERE card_id IS NOT NULL)
  GROUP BY ALL),
steps AS (SELECT *, lead(moments) OVER (PARTITION BY card_id ORDER BY tap_ts) AS following FROM moments)
SELECT station AS origin, following.station AS destination, CAST(count(*) AS BIGINT) AS journeys,
  avg(epoch_us(following.tap_ts) - epoch_us(tap_ts)) / 60e6 AS mean_minutes
FROM steps
WHERE taps = 1 AND following.taps = 1 AND direction = 'in' AND following.direction = 'out'
  AND following.tap_ts <= tap_ts + INTERVAL 4 HOUR AND station IS NOT NULL AND following.station IS NOT NULL
GROUP BY ALL"""

STATION_HOUR_ENTRIES_SQL = """SELECT station_id, CAST(isodow(tap_ts) - 1 AS INTEGER) AS day, CAST(hour(tap_ts) AS INTEGER) AS hour,
  CAST(count(DISTINCT tap_id) AS BIGINT) AS entries
FROM card_taps WHERE card_id IS NOT NULL AND lower(trim(direction)) = 'in' AND station_id IS NOT NULL
GROUP BY 1, 2, 3"""

CARD_ACTIVE_DAYS_SQL = """SELECT card_id, CAST(count(DISTINCT CAST(tap_ts AS DATE)) AS BIGINT) AS active_days,
  min(CAST(tap_ts AS DATE)) AS first_day, max(CAST(tap_ts AS DATE)) AS last_day
FROM card_taps WHERE card_id IS NOT NULL AND lower(trim(direction)) = 'in' GROUP BY card_id"""

# --- crime table and lines ----------------------------------------------------

CRIME_AREAS_NUMERIC_SQL = f"SELECT {_num('COLUMNS(*)')} FROM crime_areas"

CRIME_AREAS_OVER_2KM_SQL = f"SELECT * FROM crime_areas WHERE {_num('KmArea')} > 2"

CRIME_FEATURE_ORDER_SQL = "SELECT c47, * EXCLUDE (c47) FROM crime_areas"

CRIME_COLUMN_PROFILE_SQL = """WITH r AS (SELECT row_number() OVER () AS rid, * FROM crime_areas),
c AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (rid))))),
cols AS (SELECT CAST(ordinal_position - 1 AS INTEGER) AS pos, column_name AS name
         FROM information_schema.columns WHERE table_name = 'crime_areas')
SELECT k.pos, k.name, 'string' AS type, CAST(count(c.cell) AS BIGINT) AS non_null
FROM cols k LEFT JOIN c USING (name) GROUP BY k.pos, k.name"""

CRIME_SCHEMA_LISTING_SQL = """SELECT CAST(ordinal_position - 1 AS INTEGER) AS pos, column_name AS name,
  CAST(ordinal_position - 1 AS VARCHAR) || ',' || column_name AS listing,
  CAST(CASE WHEN ordinal_position - 1 = 47 THEN 0 ELSE ordinal_position END AS INTEGER) AS feature_rank
FROM information_schema.columns WHERE table_name = 'crime_areas'"""

HOMEP_LOG_HISTOGRAM_SQL = f"""WITH v AS (SELECT ln({_num('HomeP')}) AS x FROM crime_areas WHERE {_num('HomeP')} > 0),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (
  SELECT CAST(CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((v.x - b.lo) / ((b.hi - b.lo) / 50.0)), 49) END AS INTEGER) AS bin
  FROM v, b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(s.range AS INTEGER) AS bin,
  CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + s.range * ((b.hi - b.lo) / 50.0) END AS bin_lo,
  CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (s.range + 1) * ((b.hi - b.lo) / 50.0) END AS bin_hi,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(50) s CROSS JOIN b LEFT JOIN counts c ON c.bin = s.range
WHERE b.lo IS NOT NULL"""

CRIME_LINE_FIELD_COUNTS_SQL = """SELECT line_no, CAST(CASE WHEN value = '' THEN 1
  WHEN regexp_replace(value, ',+$', '') = '' THEN 0
  ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END AS INTEGER) AS fields
FROM crime_lines"""

CRIME_TEXT_PROFILE_SQL = """WITH f AS (SELECT value FROM crime_lines ORDER BY line_no LIMIT 1)
SELECT f.value AS first_line, (SELECT CAST(count(*) AS BIGINT) FROM crime_lines) AS line_count,
  CAST(CASE WHEN f.value = '' THEN 1 WHEN regexp_replace(f.value, ',+$', '') = '' THEN 0
       ELSE len(string_split(regexp_replace(f.value, ',+$', ''), ',')) END AS INTEGER) AS first_line_fields
FROM f"""

CRIME_FIELD_EXTRACT_SQL = f"""WITH body AS (
  SELECT line_no, string_split(value, ',') AS f FROM crime_lines WHERE line_no > (SELECT min(line_no) FROM crime_lines)),
v AS (SELECT line_no, {_num('f[1]')} AS km_area, {_num('f[3]')} AS home_p FROM body)
SELECT line_no, km_area, home_p, CASE WHEN home_p > 0 THEN ln(home_p) END AS log_home_p FROM v"""

CRIME_LARGEST_AREAS_SQL = f"""WITH v AS (SELECT {_num('KmArea')} AS km_area, * FROM crime_areas)
SELECT CAST(row_number() OVER (ORDER BY km_area DESC) AS INTEGER) AS rank_no, *
FROM v WHERE km_area IS NOT NULL ORDER BY km_area DESC LIMIT 5"""

ROSTER_PARSE_SQL = """WITH body AS (
  SELECT line_no, string_split(regexp_replace(value, '\\s+$', ''), '|') AS f
  FROM roster_lines WHERE line_no > (SELECT min(line_no) FROM roster_lines))
SELECT line_no, nullif(f[1], '') AS id, nullif(f[2], '') AS studentName, nullif(f[3], '') AS phone,
       nullif(f[4], '') AS email FROM body"""

# --- feature rows ---------------------------------------------------------------

FEATURE_LOGREG_PREDICT_SQL = """WITH s AS (
  SELECT row_id, label, 1.0 / (1.0 + exp(-(1.5 - 1.6 * features[1] + 0.9 * features[2] - 0.3 * features[3]))) AS probability
  FROM feature_rows WHERE split = 'test')
SELECT row_id, label, probability, CASE WHEN probability > 0.55 THEN 1.0 ELSE 0.0 END AS prediction FROM s"""

ORACLE_SQL = {
    "card_slot_layout": CARD_SLOT_LAYOUT_SQL,
    "card_week_long": CARD_WEEK_LONG_SQL,
    "card_week_dirty_cells": CARD_WEEK_DIRTY_CELLS_SQL,
    "card_week_duplicates": CARD_WEEK_DUPLICATES_SQL,
    "card_week_profile": CARD_WEEK_PROFILE_SQL,
    "segment_assign_given_centres": SEGMENT_ASSIGN_SQL,
    "segment_cost_given_centres": SEGMENT_COST_SQL,
    "segment_sizes_given_centres": SEGMENT_SIZES_SQL,
    "segment_sizes_tsv": SEGMENT_SIZES_TSV_SQL,
    "segment_slot_totals_given_centres": SEGMENT_SLOT_TOTALS_SQL,
    "segment_slot_means_given_centres": SEGMENT_SLOT_MEANS_SQL,
    "segment_slot_shares_given_centres": SEGMENT_SLOT_SHARES_SQL,
    "segment_profiles_given_centres": SEGMENT_PROFILES_SQL,
    "nonzero_segment_cards": NONZERO_SEGMENT_CARDS_SQL,
    "centre_week_grid": CENTRE_WEEK_GRID_SQL,
    "segment_fare_revenue": SEGMENT_FARE_REVENUE_SQL,
    "segment_week_changes": SEGMENT_WEEK_CHANGES_SQL,
    "station_journeys": STATION_JOURNEYS_SQL,
    "crime_areas_numeric": CRIME_AREAS_NUMERIC_SQL,
    "crime_areas_over_2km": CRIME_AREAS_OVER_2KM_SQL,
    "crime_feature_order": CRIME_FEATURE_ORDER_SQL,
    "crime_column_profile": CRIME_COLUMN_PROFILE_SQL,
    "crime_schema_listing": CRIME_SCHEMA_LISTING_SQL,
    "homep_log_histogram": HOMEP_LOG_HISTOGRAM_SQL,
    "crime_line_field_counts": CRIME_LINE_FIELD_COUNTS_SQL,
    "crime_text_profile": CRIME_TEXT_PROFILE_SQL,
    "crime_field_extract": CRIME_FIELD_EXTRACT_SQL,
    "crime_largest_areas_top5": CRIME_LARGEST_AREAS_SQL,
    "roster_parse": ROSTER_PARSE_SQL,
    "feature_logreg_predict": FEATURE_LOGREG_PREDICT_SQL,
    "stream_tap_dedup": TAP_DEDUP_SQL,
    "stream_tap_activity_pivot": TAP_ACTIVITY_PIVOT_SQL,
    "stream_segment_scoring": TAP_SEGMENT_ASSIGN_SQL,
}
