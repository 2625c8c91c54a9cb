"""The queries of :mod:`plcgrid.plans.queries` restated in DuckDB SQL.

Each constant is one SQL statement over views named ``readings``,
``plc_mapping``, ``machine_metadata`` and ``landed_readings``. They are an independent statement
of what each query returns, used to test the Spark plans. The statements are
assembled from shared common table expressions, defined once below.
"""

from __future__ import annotations

# Exact shape of a valid reading time (RE2 syntax, whole-text match).
_TIME_SHAPE = r"[0-9]{2}-[A-Za-z]{3}-[0-9]{4} (0?[1-9]|1[0-2]):[0-9]{2}:[0-9]{2}\.[0-9]{3} [AaPp][Mm]"

# A plain decimal number over the whole text.
_NUMERIC = r"[-+]?[0-9]+(\.[0-9]+)?"

_INPUT_TYPES = "('I', 'I1', 'I2', 'I3', 'D1')"

_KEY = "site_name, plc_name, sub_system_name, reading_type, reading_attribute"


def _parse_time(col: str) -> str:
    return (
        f"date_trunc('second', CASE WHEN regexp_full_match({col}, '{_TIME_SHAPE}') "
        f"THEN try_strptime({col}, '%d-%b-%Y %-I:%M:%S.%g %p') END)"
    )


def _floor(ts: str, step: int) -> str:
    return f"(TIMESTAMP '1970-01-01' + to_seconds(epoch({ts})::BIGINT - (epoch({ts})::BIGINT % {step})))"


_PARTS = (
    "CASE WHEN name = '' THEN [''] "
    "WHEN regexp_replace(name, '[._]+\\z', '') = '' THEN []::VARCHAR[] "
    "ELSE regexp_split_to_array(regexp_replace(name, '[._]+\\z', ''), '[._]') END"
)

_SPLIT = (
    "parts[1] AS site_name, parts[2] AS plc_name, parts[3] AS sub_system_name, "
    "parts[4] AS reading_type, parts[5] AS reading_attribute"
)


def _round2(x: str) -> str:
    # Half away from zero on the shortest decimal text of the double.
    return f"round(({x})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def _base(step: int = 5) -> str:
    """CTEs: valid, parsed, kept, buckets (with ``step``-second buckets)."""
    return f"""
valid AS (
  SELECT name, time, value, {_parse_time('time')} AS reading_date
  FROM readings
  WHERE name IS NOT NULL AND value IS NOT NULL AND time IS NOT NULL
),
valid_ok AS (SELECT * FROM valid WHERE reading_date IS NOT NULL),
parsed AS (
  SELECT name, {_SPLIT}, reading_date, {_floor('reading_date', step)} AS round_ts, value
  FROM (SELECT *, {_PARTS} AS parts FROM valid_ok)
),
kept AS (
  SELECT *, TRY_CAST(split_part(value, '.', 1) AS INTEGER) AS value_int
  FROM parsed
  WHERE reading_type IN {_INPUT_TYPES} AND regexp_full_match(value, '{_NUMERIC}')
),
buckets AS (
  SELECT {_KEY}, round_ts,
         CASE WHEN count(value_int) = 0 THEN 0
              ELSE (sum(value_int::BIGINT) // count(value_int))::INTEGER END AS avg_value
  FROM kept GROUP BY ALL
),
prev AS (
  SELECT *,
    coalesce(lag(round_ts) OVER w, round_ts) AS round_ts_prev,
    coalesce(lag(avg_value) OVER w, avg_value) AS avg_value_prev
  FROM buckets
  WINDOW w AS (PARTITION BY {_KEY} ORDER BY round_ts)
),
segments AS (
  SELECT {_KEY}, epoch(round_ts)::BIGINT AS t1, avg_value_prev AS v0, avg_value AS v1,
         greatest((epoch(round_ts)::BIGINT - epoch(round_ts_prev)::BIGINT) // {step}, 1) AS n
  FROM prev
),
ticks AS (
  SELECT {_KEY},
         TIMESTAMP '1970-01-01' + to_seconds(t1 - (n - i) * {step}) AS tick,
         v0::DOUBLE + ((v1::DOUBLE - v0::DOUBLE) * i::DOUBLE) / n::DOUBLE AS raw
  FROM segments, unnest(generate_series(1, n)) AS g(i)
),
series AS (
  SELECT {_KEY}, strftime(tick, '%Y-%m-%d %H:%M:%S') AS reading_date, {_round2('raw')} AS value
  FROM ticks
),
dimension AS (
  SELECT m.machine_type, m.machine_vendor, m.machine_serial_number, m.machine_production_date, p.plc_name
  FROM machine_metadata m JOIN plc_mapping p ON m.machine_type = p.machine_type
)"""


def _with(body: str, step: int = 5) -> str:
    return f"WITH {_base(step)}\n{body.strip()}\n"


ENRICHED_SENSOR_SERIES_SQL = _with(
    """
SELECT s.plc_name, s.site_name, s.sub_system_name, s.reading_type, s.reading_attribute,
       s.reading_date, s.value, d.machine_type, d.machine_vendor, d.machine_serial_number,
       d.machine_production_date
FROM series s JOIN dimension d ON s.plc_name = d.plc_name
"""
)

RESAMPLE_SERIES_SQL = _with(f"SELECT {_KEY}, reading_date, value FROM series")

RESAMPLE_SERIES_MINUTE_SQL = _with(f"SELECT {_KEY}, reading_date, value FROM series", step=60)

CONFORM_SCHEMA_SQL = "SELECT name, time, value FROM readings"

PARSE_TIME_SQL = f"SELECT time, {_parse_time('time')} AS reading_date FROM readings"

SPLIT_TAG_SQL = f"SELECT name, {_SPLIT} FROM (SELECT name, {_PARTS} AS parts FROM readings)"

BUCKET_TIME_SQL = f"""
SELECT time, reading_date, {_floor('reading_date', 5)} AS round_ts
FROM (SELECT time, {_parse_time('time')} AS reading_date FROM readings)
WHERE reading_date IS NOT NULL
"""

TRUNCATE_VALUE_SQL = f"""
SELECT value, TRY_CAST(split_part(value, '.', 1) AS INTEGER) AS value_int
FROM readings WHERE regexp_full_match(value, '{_NUMERIC}')
"""

FILTER_NUMERIC_SQL = f"SELECT name, time, value FROM readings WHERE regexp_full_match(value, '{_NUMERIC}')"

PARSE_READINGS_SQL = _with(f"SELECT {_KEY}, reading_date, round_ts, value FROM parsed")

FILTER_READING_TYPES_SQL = _with(
    f"SELECT {_KEY}, reading_date, round_ts, value FROM parsed WHERE reading_type IN {_INPUT_TYPES}"
)

PROJECT_SERIES_SQL = _with(f"SELECT {_KEY}, reading_date, value FROM parsed")

FORMAT_TIME_SQL = f"""
SELECT time, strftime(reading_date, '%Y-%m-%d %H:%M:%S') AS reading_date
FROM (SELECT time, {_parse_time('time')} AS reading_date FROM readings)
WHERE reading_date IS NOT NULL
"""

_REASON = f"""CASE WHEN name IS NULL THEN 'null_name'
            WHEN time IS NULL THEN 'null_time'
            WHEN {_parse_time('time')} IS NULL THEN 'bad_time'
            WHEN value IS NULL THEN 'null_value' END"""

READING_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT name, time, value, {_REASON} AS reason FROM readings)
WHERE reason IS NOT NULL
"""

REJECTION_COUNTS_SQL = f"""
WITH r AS (
  SELECT {_REASON} AS reason,
         ({_PARTS})[4] AS reading_type, value
  FROM readings
),
c AS (
  SELECT
    count(*) FILTER (WHERE reason IS NOT NULL) AS invalid,
    count(*) FILTER (WHERE reason IS NULL AND coalesce(reading_type IN {_INPUT_TYPES}, false) = false) AS type,
    count(*) FILTER (WHERE reason IS NULL AND reading_type IN {_INPUT_TYPES}
                     AND coalesce(regexp_full_match(value, '{_NUMERIC}'), false) = false) AS not_numeric,
    count(*) FILTER (WHERE reason IS NULL AND reading_type IN {_INPUT_TYPES}
                     AND regexp_full_match(value, '{_NUMERIC}')
                     AND TRY_CAST(split_part(value, '.', 1) AS INTEGER) IS NULL) AS overflow,
    count(*) FILTER (WHERE reason IS NULL AND reading_type IN {_INPUT_TYPES}
                     AND regexp_full_match(value, '{_NUMERIC}')) AS kept
  FROM r
)
SELECT 'invalid' AS stage, invalid AS rows FROM c
UNION ALL SELECT 'type', type FROM c
UNION ALL SELECT 'not_numeric', not_numeric FROM c
UNION ALL SELECT 'overflow', overflow FROM c
UNION ALL SELECT 'kept', kept FROM c
"""

EMPTY_MEAN_BUCKETS_SQL = _with(
    f"SELECT {_KEY}, round_ts, count(*) AS readings FROM kept GROUP BY ALL HAVING count(value_int) = 0"
)

MERGED_TAG_SERIES_SQL = _with(
    f"""
SELECT {_KEY}, count(DISTINCT name) AS tag_count, list_sort(list(DISTINCT name)) AS tags
FROM kept GROUP BY ALL HAVING count(DISTINCT name) >= 2
"""
)

DUPLICATE_READINGS_SQL = """
SELECT name, time, value, count(*) AS copies FROM readings GROUP BY ALL HAVING count(*) >= 2
"""

CORRECTED_READINGS_SQL = """
SELECT name, time, list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS values,
       count(*) AS deliveries
FROM readings WHERE name IS NOT NULL AND time IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT value) >= 2
"""

TAG_DICTIONARY_SQL = f"""
SELECT name, coalesce(parts[4] IN {_INPUT_TYPES}, false) AS input_type, readings, {_SPLIT}
FROM (SELECT name, count(*) AS readings, {_PARTS} AS parts
      FROM readings WHERE name IS NOT NULL GROUP BY name)
"""

MAPPING_CONFLICTS_SQL = """
SELECT plc_name, count(*) AS rows,
       list_sort(list(DISTINCT machine_type) FILTER (WHERE machine_type IS NOT NULL)) AS machine_types,
       count(DISTINCT {'m': machine_type}) = 1 AS identical
FROM plc_mapping WHERE plc_name IS NOT NULL
GROUP BY plc_name HAVING count(*) >= 2
"""

METADATA_DUPLICATE_TYPES_SQL = """
SELECT machine_type, count(*) AS rows, count(DISTINCT machine_serial_number) AS serials,
       count(DISTINCT {'v': machine_vendor, 's': machine_serial_number, 'd': machine_production_date}) = 1
         AS identical
FROM machine_metadata WHERE machine_type IS NOT NULL
GROUP BY machine_type HAVING count(*) >= 2
"""

_BOUNDS = f"""bounds AS (
  SELECT {_KEY}, min(round_ts) AS first_bucket, max(round_ts) AS last_bucket, count(*) AS observed,
         (epoch(max(round_ts))::BIGINT - epoch(min(round_ts))::BIGINT) // 5 + 1 AS ticks
  FROM buckets GROUP BY ALL
)"""

UNMAPPED_CONTROLLERS_SQL = _with(
    f"""
, {_BOUNDS}
SELECT plc_name, count(*) AS series, sum(ticks)::BIGINT AS ticks
FROM bounds b
WHERE NOT EXISTS (SELECT 1 FROM dimension d WHERE d.plc_name = b.plc_name)
GROUP BY plc_name
"""
)

SERIES_CATALOG_SQL = _with(
    f"""
SELECT {_KEY}, count(*) AS readings, count(DISTINCT name) AS tags, count(DISTINCT round_ts) AS buckets,
       min(round_ts) AS first_bucket, max(round_ts) AS last_bucket
FROM kept GROUP BY ALL
"""
)

SERIES_EXTENT_SQL = _with(
    f"""
, {_BOUNDS}
SELECT {_KEY}, ticks, observed, ticks - observed AS filled,
       (ticks - observed)::DOUBLE / ticks::DOUBLE AS fill_share
FROM bounds
"""
)

_GAPS = f"""gaps AS (
  SELECT {_KEY}, lag(round_ts) OVER (PARTITION BY {_KEY} ORDER BY round_ts) AS gap_start,
         round_ts AS gap_end
  FROM buckets
)"""

GAP_REPORT_SQL = _with(
    f"""
, {_GAPS}
SELECT {_KEY}, gap_start, gap_end,
       epoch(gap_end)::BIGINT - epoch(gap_start)::BIGINT AS seconds,
       (epoch(gap_end)::BIGINT - epoch(gap_start)::BIGINT) // 5 - 1 AS missing_ticks
FROM gaps
WHERE gap_start IS NOT NULL AND epoch(gap_end)::BIGINT - epoch(gap_start)::BIGINT > 60
"""
)

LONGEST_GAP_PER_SERIES_SQL = _with(
    f"""
, {_GAPS},
ranked AS (
  SELECT *, epoch(gap_end)::BIGINT - epoch(gap_start)::BIGINT AS seconds,
         row_number() OVER (PARTITION BY {_KEY}
                            ORDER BY epoch(gap_end)::BIGINT - epoch(gap_start)::BIGINT DESC, gap_start) AS r
  FROM gaps WHERE gap_start IS NOT NULL
)
SELECT {_KEY}, gap_start, gap_end, seconds FROM ranked WHERE r = 1
"""
)

LATEST_VALUE_PER_SERIES_SQL = _with(
    f"""
SELECT {_KEY}, strftime(max(round_ts), '%Y-%m-%d %H:%M:%S') AS reading_date,
       arg_max(avg_value, round_ts)::DOUBLE AS value
FROM buckets GROUP BY ALL
"""
)

SERIES_VALUE_RANGE_SQL = _with(
    f"""
SELECT {_KEY},
       min(avg_value) AS min_value,
       min(round_ts) FILTER (WHERE avg_value = lo) AS min_at,
       max(avg_value) AS max_value,
       min(round_ts) FILTER (WHERE avg_value = hi) AS max_at,
       count(*) AS buckets
FROM (SELECT *, min(avg_value) OVER s AS lo, max(avg_value) OVER s AS hi
      FROM buckets WINDOW s AS (PARTITION BY {_KEY}))
GROUP BY ALL
"""
)

HOURLY_BUCKET_MEANS_SQL = _with(
    f"""
SELECT {_KEY}, {_floor('reading_date', 3600)} AS hour_ts,
       CASE WHEN count(value_int) = 0 THEN 0
            ELSE (sum(value_int::BIGINT) // count(value_int))::INTEGER END AS avg_value,
       count(*) AS readings
FROM kept GROUP BY ALL
"""
)

MACHINE_OUTPUT_COUNTS_SQL = _with(
    f"""
, {_BOUNDS}
SELECT d.machine_type,
       count(DISTINCT {{'a': b.site_name, 'b': b.plc_name, 'c': b.sub_system_name, 'd': b.reading_type,
                        'e': b.reading_attribute}}) AS series,
       sum(b.ticks)::BIGINT AS rows,
       strftime(min(b.first_bucket), '%Y-%m-%d %H:%M:%S') AS first_date,
       strftime(max(b.last_bucket), '%Y-%m-%d %H:%M:%S') AS last_date
FROM bounds b JOIN dimension d ON b.plc_name = d.plc_name
GROUP BY d.machine_type
"""
)

CONTROLLER_ACTIVITY_SQL = _with(
    f"""
SELECT plc_name, count(*) AS readings,
       count(DISTINCT {{'a': site_name, 'b': plc_name, 'c': sub_system_name, 'd': reading_type,
                        'e': reading_attribute}}) AS series,
       min(reading_date) AS first_time, max(reading_date) AS last_time
FROM kept GROUP BY plc_name
"""
)

BUSIEST_SERIES_TOP10_SQL = _with(
    f"""
, counts AS (SELECT {_KEY}, count(*) AS readings FROM kept GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY readings DESC, site_name ASC NULLS FIRST, plc_name ASC NULLS FIRST,
        sub_system_name ASC NULLS FIRST, reading_type ASC NULLS FIRST,
        reading_attribute ASC NULLS FIRST))::INTEGER AS rank,
       readings, {_KEY}
FROM counts
ORDER BY rank LIMIT 10
"""
)

BUCKET_VALUES_SQL = _with(
    f"""
SELECT {_KEY}, round_ts,
       coalesce(list_sort(list(value_int) FILTER (WHERE value_int IS NOT NULL)), []::INTEGER[]) AS values
FROM kept GROUP BY ALL
"""
)

BUCKET_INT_MEAN_SQL = _with(f"SELECT {_KEY}, round_ts, avg_value FROM buckets")

SERIES_ROW_NUMBER_SQL = _with(
    f"""
SELECT {_KEY}, round_ts,
       (row_number() OVER (PARTITION BY {_KEY} ORDER BY round_ts))::INTEGER AS rn
FROM buckets
"""
)

SERIES_PREVIOUS_POINT_SQL = _with(f"SELECT {_KEY}, round_ts, avg_value, round_ts_prev, avg_value_prev FROM prev")

TIME_GRID_SQL = _with(f"SELECT {_KEY}, tick FROM ticks")

INTERPOLATE_LINEAR_SQL = _with(f"SELECT {_KEY}, tick, raw AS value FROM ticks")

ROUND_VALUE_SQL = _with(f"SELECT {_KEY}, tick, raw, {_round2('raw')} AS value FROM ticks")

MACHINE_DIMENSION_SQL = _with("SELECT * FROM dimension")

ENRICH_READINGS_SQL = _with(
    """
SELECT k.plc_name, k.site_name, k.sub_system_name, k.reading_type, k.reading_attribute,
       k.reading_date, k.value, d.machine_type, d.machine_vendor, d.machine_serial_number,
       d.machine_production_date
FROM kept k JOIN dimension d ON k.plc_name = d.plc_name
"""
)

SCAN_REPARTITION_SQL = "SELECT name, time, value FROM readings"

_VALUED = f"""
valued AS (
  SELECT {_KEY}, round_ts, (sum(value_int::BIGINT) // count(value_int))::INTEGER AS avg_value
  FROM kept GROUP BY ALL HAVING count(value_int) > 0
)"""

DIGITAL_STATE_INTERVALS_SQL = _with(
    f"""
, {_VALUED},
marked AS (
  SELECT *, coalesce((avg_value <> lag(avg_value) OVER w)::INTEGER, 1) AS starts
  FROM valued WHERE reading_type = 'D1'
  WINDOW w AS (PARTITION BY {_KEY} ORDER BY round_ts)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY {_KEY} ORDER BY round_ts) AS run FROM marked),
intervals AS (
  SELECT {_KEY}, run, min(round_ts) AS started_at, max(round_ts) AS last_at, any_value(avg_value) AS state,
         count(*) AS buckets
  FROM runs GROUP BY ALL
),
ended AS (
  SELECT *, coalesce(lead(started_at) OVER (PARTITION BY {_KEY} ORDER BY run), last_at) AS ended_at FROM intervals
)
SELECT {_KEY}, started_at, ended_at, state, buckets,
       (epoch(ended_at) - epoch(started_at))::BIGINT AS seconds
FROM ended
"""
)

SENSOR_OUTLIERS_SQL = _with(
    f"""
, {_VALUED},
scored AS (
  SELECT *, avg(avg_value) OVER w AS series_mean, stddev_samp(avg_value) OVER w AS series_stddev
  FROM valued WINDOW w AS (PARTITION BY {_KEY})
)
SELECT {_KEY}, round_ts, avg_value, series_mean, series_stddev,
       (avg_value - series_mean) / series_stddev AS score
FROM scored WHERE series_stddev > 0 AND abs(avg_value - series_mean) > 3 * series_stddev
"""
)

RUNNING_PERIODS_SQL = _with(
    f"""
, marked AS (
  SELECT *, coalesce(epoch(reading_date) - epoch(lag(reading_date) OVER w) > 600, TRUE)::INTEGER AS starts
  FROM kept WINDOW w AS (PARTITION BY plc_name ORDER BY reading_date)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY plc_name ORDER BY reading_date RANGE UNBOUNDED PRECEDING) AS period FROM marked
)
SELECT plc_name, min(reading_date) AS started_at, max(reading_date) AS ended_at,
       (epoch(max(reading_date)) - epoch(min(reading_date)))::BIGINT AS seconds,
       count(*) AS readings, count(DISTINCT ({_KEY})) AS series
FROM numbered GROUP BY plc_name, period
"""
)

# Missing texts sort before all others, so they are compared as '' and others with a letter in front.
STATE_AT_READING_SQL = _with(
    f"""
, states AS (
  SELECT site_name AS site, plc_name AS plc, reading_date AS state_at,
         max((coalesce('x' || sub_system_name, ''), coalesce('x' || reading_attribute, ''), value_int)) AS best
  FROM kept WHERE reading_type = 'D1' AND value_int IS NOT NULL GROUP BY ALL
)
SELECT {_KEY}, reading_date, value, best[3] AS state, state_at,
       CASE WHEN best[1] <> '' THEN best[1][2:] END AS state_sub_system_name,
       CASE WHEN best[2] <> '' THEN best[2][2:] END AS state_attribute
FROM (SELECT * FROM kept WHERE reading_type <> 'D1') r
ASOF LEFT JOIN states s ON r.site_name = s.site AND r.plc_name = s.plc AND r.reading_date >= s.state_at
"""
)

# Alarms are gone through in time order: each step takes a controller's first trip after the last one's end.
ALARM_SEQUENCES_SQL = "WITH RECURSIVE" + _with(
    f"""
, {_VALUED},
outliers AS (
  SELECT DISTINCT site_name, plc_name, round_ts AS alarm_at
  FROM (SELECT *, avg(avg_value) OVER w AS m, stddev_samp(avg_value) OVER w AS s FROM valued WINDOW w AS (PARTITION BY {_KEY}))
  WHERE s > 0 AND abs(avg_value - m) > 3 * s AND reading_type <> 'D1'
),
changes AS (
  SELECT site_name, plc_name, round_ts AS at, avg_value AS state
  FROM (SELECT *, lag(avg_value) OVER (PARTITION BY {_KEY} ORDER BY round_ts) AS before FROM valued WHERE reading_type = 'D1')
  WHERE before <> avg_value AND avg_value IN (0, 1)
),
offs AS (
  SELECT a.*, min(c.at) AS off_at FROM outliers a JOIN changes c
  ON a.site_name = c.site_name AND a.plc_name = c.plc_name AND c.state = 0 AND c.at > a.alarm_at GROUP BY ALL
),
trips AS (
  SELECT a.*, min(c.at) AS on_at FROM offs a JOIN changes c
  ON a.site_name = c.site_name AND a.plc_name = c.plc_name AND c.state = 1 AND c.at > a.off_at GROUP BY ALL
  HAVING min(c.at) <= a.alarm_at + INTERVAL 15 MINUTE
),
taken AS (
  SELECT site_name, plc_name, min((alarm_at, off_at, on_at)) AS x FROM trips GROUP BY ALL
  UNION ALL
  SELECT site_name, plc_name, x FROM (
    SELECT t.site_name, t.plc_name, min((t.alarm_at, t.off_at, t.on_at)) AS x
    FROM taken JOIN trips t ON t.site_name = taken.site_name AND t.plc_name = taken.plc_name AND t.alarm_at > taken.x[3]
    GROUP BY ALL
  )
)
SELECT site_name, plc_name, x[1] AS alarm_at, x[2] AS off_at, x[3] AS on_at, (epoch(x[3]) - epoch(x[1]))::BIGINT AS seconds
FROM taken
"""
).strip().removeprefix("WITH")

# Missing parts sort before all texts, so they are compared as '' and others with a letter in front.
_SENSOR_ORDER = ", ".join(
    f"coalesce('x' || {{0}}.{c}, '')" for c in ("sub_system_name", "reading_type", "reading_attribute")
)

SENSOR_CORRELATION_SQL = _with(
    f"""
, {_VALUED}
SELECT a.site_name, a.plc_name,
       a.sub_system_name AS sub_system_name_a, a.reading_type AS reading_type_a, a.reading_attribute AS reading_attribute_a,
       b.sub_system_name AS sub_system_name_b, b.reading_type AS reading_type_b, b.reading_attribute AS reading_attribute_b,
       count(*) AS buckets,
       CASE WHEN min(a.avg_value) < max(a.avg_value) AND min(b.avg_value) < max(b.avg_value)
            THEN round(corr(a.avg_value, b.avg_value), 4) END AS correlation
FROM valued a JOIN valued b
  ON a.site_name = b.site_name AND a.plc_name = b.plc_name AND a.round_ts = b.round_ts
 AND ({_SENSOR_ORDER.format('a')}) < ({_SENSOR_ORDER.format('b')})
GROUP BY ALL HAVING count(*) >= 30
"""
)

CURRENT_READINGS_SQL = """
SELECT name, time, value, landed_at
FROM (SELECT DISTINCT * FROM landed_readings)
WHERE name IS NOT NULL AND time IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, time ORDER BY landed_at DESC, value DESC) = 1
"""


def _landed_series(rows: str) -> str:
    return _with(f"SELECT {_KEY}, reading_date, value FROM series").replace("FROM readings", f"FROM {rows}")


SERIES_RESTATEMENT_SQL = f"""
WITH published AS ({_landed_series("(SELECT * FROM landed_readings WHERE landed_at <= '2026-03-15 06:00:00')")}),
current AS ({_landed_series("landed_readings")})
SELECT {", ".join(f"p.{c}" for c in _KEY.split(", "))}, p.reading_date,
       p.value AS published_value, c.value AS current_value
FROM published p JOIN current c
  ON p.reading_date = c.reading_date AND {" AND ".join(f"p.{c} IS NOT DISTINCT FROM c.{c}" for c in _KEY.split(", "))}
WHERE p.value <> c.value
"""

STREAM_LANDING_LAG_SQL = f"""
WITH timed AS (SELECT landed_at, name, {_parse_time('time')} AS read_at FROM landed_readings),
newest AS (SELECT landed_at, name, max(read_at) AS newest FROM timed WHERE name IS NOT NULL GROUP BY ALL),
known AS (
  SELECT landed_at, name,
         max(newest) OVER (PARTITION BY name ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM newest
),
lags AS (
  SELECT t.landed_at, CASE WHEN t.read_at < k.newest THEN (epoch(k.newest) - epoch(t.read_at))::BIGINT END AS lag
  FROM timed t LEFT JOIN known k ON t.landed_at = k.landed_at AND t.name = k.name
)
SELECT landed_at, count(*) AS rows, count(lag) AS late_rows, max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM lags GROUP BY landed_at
"""

STREAM_BUCKET_MEANS_SQL = f"""
WITH timed AS (
  SELECT landed_at, value, {_parse_time('time')} AS read_at, {_PARTS} AS parts
  FROM landed_readings WHERE name IS NOT NULL AND value IS NOT NULL
),
kept AS (
  SELECT landed_at, read_at, {_floor('read_at', 5)} AS round_ts, {_SPLIT}, TRY_CAST(split_part(value, '.', 1) AS INTEGER) AS value_int
  FROM timed WHERE read_at IS NOT NULL AND parts[4] IN {_INPUT_TYPES} AND regexp_full_match(value, '{_NUMERIC}')
),
known AS (
  SELECT landed_at, max(max(read_at)) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM kept GROUP BY landed_at
)
SELECT {_KEY}, round_ts,
       CASE WHEN count(value_int) = 0 THEN 0 ELSE (sum(value_int::BIGINT) // count(value_int))::INTEGER END AS avg_value,
       count(*) AS readings
FROM kept JOIN known USING (landed_at)
WHERE newest IS NULL OR round_ts + INTERVAL 5 SECOND > newest - INTERVAL 1 HOUR
GROUP BY ALL
"""

MACHINE_HEALTH_REPORT_SQL = _with(
    f"""
, {_VALUED}, {_BOUNDS},
gaps AS (
  SELECT plc_name, max(seconds) AS longest FROM (
    SELECT plc_name, (epoch(round_ts) - epoch(lag(round_ts) OVER (PARTITION BY {_KEY} ORDER BY round_ts)))::BIGINT AS seconds
    FROM buckets
  ) GROUP BY ALL
),
scored AS (
  SELECT *, avg(avg_value) OVER w AS series_mean, stddev_samp(avg_value) OVER w AS series_stddev
  FROM valued WINDOW w AS (PARTITION BY {_KEY})
),
outliers AS (
  SELECT plc_name, count(*) AS n FROM scored
  WHERE series_stddev > 0 AND abs(avg_value - series_mean) > 3 * series_stddev GROUP BY ALL
),
controllers AS (
  SELECT plc_name, count(*) AS series, max(last_bucket) AS last_time, sum(observed) AS observed, sum(ticks) AS ticks
  FROM bounds WHERE plc_name IS NOT NULL GROUP BY ALL
),
owned AS (SELECT DISTINCT machine_type, plc_name FROM plc_mapping WHERE plc_name IS NOT NULL)
SELECT m.machine_type, count(o.plc_name) AS controllers, count(o.plc_name) - count(c.plc_name) AS silent_controllers,
       coalesce(sum(c.series), 0)::BIGINT AS series, max(c.last_time) AS last_time,
       sum(c.observed)::DOUBLE / sum(c.ticks)::DOUBLE AS observed_share,
       max(CASE WHEN c.plc_name IS NOT NULL THEN coalesce(g.longest, 0) END) AS longest_gap_seconds,
       coalesce(sum(x.n), 0)::BIGINT AS outliers
FROM (SELECT DISTINCT machine_type FROM machine_metadata WHERE machine_type IS NOT NULL) m
LEFT JOIN owned o USING (machine_type) LEFT JOIN controllers c USING (plc_name)
LEFT JOIN gaps g USING (plc_name) LEFT JOIN outliers x USING (plc_name)
GROUP BY m.machine_type
"""
)


def _loose(name: str) -> str:
    return f"nullif(regexp_replace(lower(trim({name})), '(^|[^0-9])0+([0-9])', '\\1\\2', 'g'), '')"


MAPPING_REPAIRS_SQL = _with(
    f"""
, {_BOUNDS},
unmapped AS (
  SELECT plc_name, sum(ticks)::BIGINT AS ticks FROM bounds
  WHERE plc_name IS NOT NULL AND plc_name NOT IN (SELECT plc_name FROM dimension WHERE plc_name IS NOT NULL)
  GROUP BY plc_name
),
found AS (
  SELECT DISTINCT u.plc_name, p.plc_name AS mapped_plc_name, p.machine_type AS mapped_machine_type, m.machine_type, u.ticks
  FROM unmapped u JOIN plc_mapping p ON {_loose('u.plc_name')} = {_loose('p.plc_name')}
  JOIN machine_metadata m ON {_loose('p.machine_type')} = {_loose('m.machine_type')}
)
SELECT *, (SELECT count(DISTINCT {_loose('g.machine_type')}) FROM found g WHERE g.plc_name = f.plc_name) AS machines
FROM found f
"""
)

ALIKE_SENSORS_SQL = _with(
    f"""
, shapes AS (
  SELECT {_KEY}, date_trunc('hour', t.tick) AS hour_ts, list({_round2('t.raw')} ORDER BY t.tick) AS shape
  FROM ticks t
  GROUP BY ALL
  HAVING count(*) = 60 AND min({_round2('t.raw')}) < max({_round2('t.raw')})
),
seen AS (SELECT {_KEY}, date_trunc('hour', round_ts) AS hour_ts FROM buckets GROUP BY ALL HAVING count(*) >= 30),
full_hours AS (
  SELECT row_number() OVER (ORDER BY {", ".join(f"s.{c} NULLS FIRST" for c in _KEY.split(", "))}) AS place, s.*
  FROM shapes s JOIN seen b ON s.hour_ts = b.hour_ts AND {" AND ".join(f"s.{c} IS NOT DISTINCT FROM b.{c}" for c in _KEY.split(", "))}
),
pairs AS (
  SELECT {", ".join(f"{s}.{c} AS {c}_{s}" for s in "ab" for c in _KEY.split(", "))}, a.hour_ts, a.place AS one, b.place AS other,
         unnest(a.shape) AS x, unnest(b.shape) AS y
  FROM full_hours a JOIN full_hours b ON a.hour_ts = b.hour_ts AND a.place < b.place
   AND (a.site_name IS DISTINCT FROM b.site_name OR a.plc_name IS DISTINCT FROM b.plc_name)
)
SELECT * EXCLUDE (one, other)
FROM (SELECT * EXCLUDE (x, y), corr(x, y) AS correlation FROM pairs GROUP BY ALL)
WHERE correlation >= 0.95
""",
    step=60,
)

# Query name -> SQL statement.
STATEMENTS = {
    "enriched_sensor_series": ENRICHED_SENSOR_SERIES_SQL,
    "resample_series": RESAMPLE_SERIES_SQL,
    "resample_series_minute": RESAMPLE_SERIES_MINUTE_SQL,
    "conform_schema": CONFORM_SCHEMA_SQL,
    "parse_time": PARSE_TIME_SQL,
    "split_tag": SPLIT_TAG_SQL,
    "bucket_time": BUCKET_TIME_SQL,
    "truncate_value": TRUNCATE_VALUE_SQL,
    "filter_numeric": FILTER_NUMERIC_SQL,
    "filter_reading_types": FILTER_READING_TYPES_SQL,
    "parse_readings": PARSE_READINGS_SQL,
    "project_series": PROJECT_SERIES_SQL,
    "format_time": FORMAT_TIME_SQL,
    "reading_quarantine": READING_QUARANTINE_SQL,
    "rejection_counts": REJECTION_COUNTS_SQL,
    "empty_mean_buckets": EMPTY_MEAN_BUCKETS_SQL,
    "merged_tag_series": MERGED_TAG_SERIES_SQL,
    "mapping_conflicts": MAPPING_CONFLICTS_SQL,
    "metadata_duplicate_types": METADATA_DUPLICATE_TYPES_SQL,
    "duplicate_readings": DUPLICATE_READINGS_SQL,
    "corrected_readings": CORRECTED_READINGS_SQL,
    "tag_dictionary": TAG_DICTIONARY_SQL,
    "series_catalog": SERIES_CATALOG_SQL,
    "series_extent": SERIES_EXTENT_SQL,
    "gap_report": GAP_REPORT_SQL,
    "longest_gap_per_series": LONGEST_GAP_PER_SERIES_SQL,
    "latest_value_per_series": LATEST_VALUE_PER_SERIES_SQL,
    "series_value_range": SERIES_VALUE_RANGE_SQL,
    "hourly_bucket_means": HOURLY_BUCKET_MEANS_SQL,
    "controller_activity": CONTROLLER_ACTIVITY_SQL,
    "busiest_series_top10": BUSIEST_SERIES_TOP10_SQL,
    "bucket_values": BUCKET_VALUES_SQL,
    "bucket_int_mean": BUCKET_INT_MEAN_SQL,
    "series_row_number": SERIES_ROW_NUMBER_SQL,
    "series_previous_point": SERIES_PREVIOUS_POINT_SQL,
    "time_grid": TIME_GRID_SQL,
    "interpolate_linear": INTERPOLATE_LINEAR_SQL,
    "round_value": ROUND_VALUE_SQL,
    "scan_repartition": SCAN_REPARTITION_SQL,
    "digital_state_intervals": DIGITAL_STATE_INTERVALS_SQL,
    "sensor_correlation": SENSOR_CORRELATION_SQL,
    "running_periods": RUNNING_PERIODS_SQL,
    "state_at_reading": STATE_AT_READING_SQL,
    "alarm_sequences": ALARM_SEQUENCES_SQL,
}
