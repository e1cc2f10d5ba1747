"""Reference SQL (DuckDB dialect) for the trip jobs, used by the tests.

Each constant computes, over the ``trip_records`` view, what the job of the
same name in ``plans.trips`` or ``plans.fares`` returns.  The shared common
table expressions state the rules once: the newest version of each trip,
date and clock parsing, and the three cleaning stages with exact quantiles
(the value at position ceil(p n) in ascending order; decimal literals keep
p n exact).
"""

# Newest delivered version of each trip.
CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingest_ts DESC) AS rn FROM trip_records
  ) WHERE rn = 1
)"""

# Parsed date (DATE) and clock (seconds since midnight) of a table ``src``.
def parsed(src: str, name: str = "p") -> str:
    def date(c: str) -> str:
        t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
        return (
            f"CASE WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') "
            f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END"
        )

    def clock(c: str) -> str:
        t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
        pat = "'^(\\d{1,2}):(\\d{2})(:(\\d{2}))?$'"
        h = f"TRY_CAST(regexp_extract({t}, {pat}, 1) AS INT)"
        m = f"TRY_CAST(regexp_extract({t}, {pat}, 2) AS INT)"
        s = f"coalesce(TRY_CAST(NULLIF(regexp_extract({t}, {pat}, 4), '') AS INT), 0)"
        return (
            f"CASE WHEN regexp_matches({t}, {pat}) AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
            f"THEN {h} * 3600 + {m} * 60 + {s} END"
        )

    return f"""
{name} AS (
  SELECT *,
    {date('pickup_date')} AS pd, {clock('pickup_time')} AS ps,
    {date('dropoff_date')} AS dd, {clock('dropoff_time')} AS ds
  FROM {src}
)"""


def _rank_value(src: str, col: str, p: str) -> str:
    return (
        f"(SELECT {col} FROM (SELECT {col}, row_number() OVER (ORDER BY {col}) AS rn, count(*) OVER () AS n "
        f"FROM {src}) WHERE rn = greatest(1, ceil({p} * n)))"
    )


# The three cleaning stages over ``cur``.
CLEANING = f"""
s1 AS (
  SELECT * FROM cur
  WHERE fare >= 0 AND tip >= 0 AND distance IS NOT NULL
    AND NOT isnan(fare) AND NOT isnan(tip) AND NOT isnan(distance)
),
q99 AS (SELECT {_rank_value('s1', 'fare', '0.99')} AS v),
s2 AS (SELECT s1.* FROM s1, q99 WHERE s1.fare <= q99.v),
fences AS (
  SELECT
    {_rank_value('s2', 'distance', '0.25')} AS d1, {_rank_value('s2', 'distance', '0.75')} AS d3,
    {_rank_value('s2', 'tip', '0.25')} AS t1, {_rank_value('s2', 'tip', '0.75')} AS t3,
    {_rank_value('s2', 'fare', '0.25')} AS f1, {_rank_value('s2', 'fare', '0.75')} AS f3
),
clean AS (
  SELECT s2.* FROM s2, fences
  WHERE s2.distance BETWEEN d1 - 1.5 * (d3 - d1) AND d3 + 1.5 * (d3 - d1)
    AND s2.tip BETWEEN t1 - 1.5 * (t3 - t1) AND t3 + 1.5 * (t3 - t1)
    AND s2.fare BETWEEN f1 - 1.5 * (f3 - f1) AND f3 + 1.5 * (f3 - f1)
)"""

HOUR_LABELS = """
CASE WHEN h < 12 THEN h::VARCHAR || ' AM' WHEN h = 12 THEN '12 PM' WHEN h IS NOT NULL THEN (h - 12)::VARCHAR || ' PM' END"""
NEXT_HOUR_LABELS = """
CASE WHEN h < 11 THEN (h + 1)::VARCHAR || ' AM' WHEN h = 11 THEN '12 PM' WHEN h <= 22 THEN (h - 11)::VARCHAR || ' PM'
     WHEN h = 23 THEN '12 AM' END"""
TIME_OF_DAY = """
CASE WHEN h BETWEEN 4 AND 5 THEN 'Early Morning' WHEN h BETWEEN 6 AND 7 THEN 'Morning'
     WHEN h BETWEEN 8 AND 11 THEN 'Mid Morning' WHEN h BETWEEN 12 AND 13 THEN 'Noon'
     WHEN h BETWEEN 14 AND 16 THEN 'Afternoon' WHEN h BETWEEN 17 AND 19 THEN 'Evening'
     WHEN h BETWEEN 20 AND 23 THEN 'Night' WHEN h BETWEEN 0 AND 3 THEN 'Late Night' END"""

DURATION = "CAST(date_diff('day', pd, dd) AS BIGINT) * 86400 + ds - ps"

CLEAN_TRIPS_SQL = f"""
WITH {CURRENT}, {CLEANING}
SELECT trip_id, pickup_date, pickup_time, dropoff_date, dropoff_time, distance, fare, tip, ingest_ts FROM clean
"""

CLEAN_TRIPS_COUNTS_SQL = f"""
WITH {CURRENT}, {CLEANING}
SELECT 'current' AS stage, (SELECT count(*) FROM cur) AS rows, NULL::DOUBLE AS lower_fence, NULL::DOUBLE AS upper_fence
UNION ALL SELECT 'valid_money', (SELECT count(*) FROM s1), NULL, NULL
UNION ALL SELECT 'below_p99', (SELECT count(*) FROM s2), NULL, (SELECT v FROM q99)
UNION ALL SELECT 'within_iqr', (SELECT count(*) FROM clean),
  (SELECT f1 - 1.5 * (f3 - f1) FROM fences), (SELECT f3 + 1.5 * (f3 - f1) FROM fences)
"""

TRIP_FEATURES_SQL = f"""
WITH {CURRENT}, {parsed('cur')}
SELECT trip_id,
  pickup_date || ' ' || pickup_time AS pickup_datetime,
  dropoff_date || ' ' || dropoff_time AS dropoff_datetime,
  ({DURATION}) / 60.0 AS duration,
  h AS pickup_hour,
  {TIME_OF_DAY} AS time_of_day,
  {HOUR_LABELS} AS pickup_period,
  {NEXT_HOUR_LABELS} AS next_hour_period
FROM (SELECT *, CAST(ps // 3600 AS INT) AS h FROM p)
"""

HOURLY_DEMAND_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')}
SELECT h AS pickup_hour, {HOUR_LABELS} AS pickup_period, {NEXT_HOUR_LABELS} AS next_hour_period, count(*) AS trip_count
FROM (SELECT CAST(ps // 3600 AS INT) AS h FROM p) WHERE h IS NOT NULL
GROUP BY h ORDER BY h
"""

PEAK_HOUR_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')}
SELECT h AS pickup_hour, {HOUR_LABELS} AS pickup_period, {NEXT_HOUR_LABELS} AS next_hour_period, count(*) AS trip_count
FROM (SELECT CAST(ps // 3600 AS INT) AS h FROM p) WHERE h IS NOT NULL
GROUP BY h ORDER BY trip_count DESC, h LIMIT 1
"""

TRIP_SUMMARY_SQL = f"""
WITH {CURRENT}, {CLEANING}
SELECT count(*) AS total_records, avg(fare) AS average_fare, avg(tip) AS average_tip, avg(distance) AS average_distance
FROM clean
"""

TRIPS_BY_WEEKDAY_SQL = f"""
WITH {CURRENT}, {parsed('cur')}
SELECT CAST(isodow(pd) AS INT) AS day_of_week, count(*) AS trip_count, count(DISTINCT pd) AS days,
       count(*) / count(DISTINCT pd) AS trips_per_day
FROM p WHERE pd IS NOT NULL GROUP BY 1
"""

DEMAND_BY_TIME_OF_DAY_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')}
SELECT {TIME_OF_DAY} AS time_of_day, count(*) AS trip_count, avg(fare) AS avg_fare, avg(tip) AS avg_tip
FROM (SELECT *, CAST(ps // 3600 AS INT) AS h FROM p) GROUP BY 1
"""


def _describe(c: str) -> str:
    v = f"CASE WHEN NOT isnan({c}) THEN {c} END"
    return (
        f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
        f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS stddev, min({v}) AS min, max({v}) AS max FROM cur"
    )


DESCRIBE_TRIP_COLUMNS_SQL = f"""
WITH {CURRENT}
{_describe('distance')} UNION ALL {_describe('fare')} UNION ALL {_describe('tip')}
"""


def _report_text(c: str, parsed_col: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {parsed_col} IS NULL) AS bad_count, "
        f"0::BIGINT AS negative_count, 0::BIGINT AS extreme_count FROM p"
    )


def _report_measure(c: str, limit: int) -> str:
    return (
        f"SELECT '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL), count(*) FILTER (WHERE isnan({c})), "
        f"count(*) FILTER (WHERE NOT isnan({c}) AND {c} < 0), count(*) FILTER (WHERE NOT isnan({c}) AND {c} > {limit}) FROM p"
    )


TRIP_VALIDATION_REPORT_SQL = f"""
WITH {parsed('trip_records')}
SELECT 'trip_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trip_id IS NULL) AS null_count,
  count(*) FILTER (WHERE trip_id = 0) AS bad_count, 0::BIGINT AS negative_count, 0::BIGINT AS extreme_count FROM p
UNION ALL {_report_text('pickup_date', 'pd')}
UNION ALL {_report_text('pickup_time', 'ps')}
UNION ALL {_report_text('dropoff_date', 'dd')}
UNION ALL {_report_text('dropoff_time', 'ds')}
UNION ALL {_report_measure('distance', 100)}
UNION ALL {_report_measure('fare', 500)}
UNION ALL {_report_measure('tip', 200)}
"""

TRIP_QUARANTINE_SQL = f"""
WITH {parsed('trip_records')}
SELECT trip_id, ingest_ts, pickup_date, pickup_time, dropoff_date, dropoff_time,
  CASE WHEN pd IS NULL OR ps IS NULL THEN 'bad_pickup'
       WHEN dd IS NULL OR ds IS NULL THEN 'bad_dropoff'
       ELSE 'missing_measure' END AS reason
FROM p
WHERE pd IS NULL OR ps IS NULL OR dd IS NULL OR ds IS NULL
   OR distance IS NULL OR isnan(distance) OR fare IS NULL OR tip IS NULL
"""

TRIP_PROJECTION_SQL = """
SELECT trip_id AS trip_id, distance AS miles, fare AS fare_amount, tip AS tip_amount FROM trip_records
"""

HEAD_TRIPS_SQL = f"""
WITH {CURRENT}
SELECT trip_id, pickup_date, pickup_time, dropoff_date, dropoff_time, distance, fare, tip, ingest_ts
FROM cur ORDER BY trip_id LIMIT 20
"""

SPLIT_HASH = "CAST(('0x' || substr(md5('split:42:' || trip_id::VARCHAR), 1, 8)) AS BIGINT) / 4294967296.0"
SAMPLE_HASH = "CAST(('0x' || substr(md5('sample:42:' || trip_id::VARCHAR), 1, 8)) AS BIGINT) / 4294967296.0"

TRIP_ROW_COUNTS_SQL = f"""
SELECT count(*) AS delivered_rows, count(DISTINCT trip_id) AS distinct_trips,
  (SELECT count(*) FROM (SELECT DISTINCT trip_id FROM trip_records) WHERE {SPLIT_HASH} < 0.8) AS train_rows,
  (SELECT count(*) FROM (SELECT DISTINCT trip_id FROM trip_records) WHERE {SPLIT_HASH} >= 0.8) AS test_rows
FROM trip_records
"""

TRIP_SPLIT_SQL = f"""
SELECT trip_id, CASE WHEN {SPLIT_HASH} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT trip_id FROM trip_records)
"""

TRIP_SAMPLE_SQL = f"""
SELECT trip_id FROM (SELECT DISTINCT trip_id FROM trip_records) WHERE {SAMPLE_HASH} < 0.5
"""


def _quantile_rows(c: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {p}::DOUBLE AS p, "
        f"(SELECT {c} FROM (SELECT {c}, row_number() OVER (ORDER BY {c}) AS rn, count(*) OVER () AS n "
        f"FROM cur WHERE {c} IS NOT NULL AND NOT isnan({c})) WHERE rn = greatest(1, ceil({p} * n))) AS value"
        for p in ("0.01", "0.25", "0.5", "0.75", "0.99")
    )


TRIP_QUANTILES_SQL = f"""
WITH {CURRENT}
{_quantile_rows('distance')} UNION ALL {_quantile_rows('fare')} UNION ALL {_quantile_rows('tip')}
"""

TRIP_FILL_MISSING_SQL = f"""
WITH {CURRENT},
m AS (SELECT avg(distance) FILTER (WHERE NOT isnan(distance)) AS md, avg(fare) FILTER (WHERE NOT isnan(fare)) AS mf,
             avg(tip) FILTER (WHERE NOT isnan(tip)) AS mt FROM cur)
SELECT trip_id,
  CASE WHEN distance IS NULL OR isnan(distance) THEN md ELSE distance END AS distance,
  CASE WHEN fare IS NULL OR isnan(fare) THEN mf ELSE fare END AS fare,
  CASE WHEN tip IS NULL OR isnan(tip) THEN mt ELSE tip END AS tip,
  CAST((CASE WHEN (distance IS NULL OR isnan(distance)) AND md IS NOT NULL THEN 1 ELSE 0 END)
     + (CASE WHEN (fare IS NULL OR isnan(fare)) AND mf IS NOT NULL THEN 1 ELSE 0 END)
     + (CASE WHEN (tip IS NULL OR isnan(tip)) AND mt IS NOT NULL THEN 1 ELSE 0 END) AS INT) AS filled
FROM cur, m
"""

TRIP_SCALE_FEATURES_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')},
d AS (SELECT trip_id, distance, ({DURATION}) / 60.0 AS duration FROM p WHERE ({DURATION}) IS NOT NULL),
s AS (SELECT count(*) AS n, avg(distance) AS md, stddev_samp(distance) AS sd, avg(duration) AS mu, stddev_samp(duration) AS su FROM d)
SELECT trip_id,
  CASE WHEN n < 2 OR sd = 0 THEN 0.0 ELSE (distance - md) / sd END AS distance_z,
  CASE WHEN n < 2 OR su = 0 THEN 0.0 ELSE (duration - mu) / su END AS duration_z
FROM d, s
"""

TRIP_ASSEMBLE_FEATURES_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')}
SELECT trip_id, [distance, ({DURATION}) / 60.0] AS features, fare AS label
FROM p WHERE ({DURATION}) IS NOT NULL
"""

FARE_SCORE_TRIPS_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')}
SELECT trip_id, 2.5 + 2.0 * distance + 0.35 * (({DURATION}) / 60.0) AS prediction,
       fare - (2.5 + 2.0 * distance + 0.35 * (({DURATION}) / 60.0)) AS residual
FROM p
"""

FARE_MODEL_DISTANCE_SQL = f"""
WITH {CURRENT}, {CLEANING},
sp AS (SELECT *, CASE WHEN {SPLIT_HASH} < 0.8 THEN 'train' ELSE 'test' END AS split FROM clean),
m AS (SELECT regr_intercept(fare, distance) AS b, regr_slope(fare, distance) AS w, count(*) AS n FROM sp WHERE split = 'train'),
e AS (SELECT count(*) AS n, avg((fare - b - w * distance) ^ 2) AS mse, avg(abs(fare - b - w * distance)) AS mae,
             var_pop(fare) AS vy FROM sp, m WHERE split = 'test')
SELECT 'm1' AS model, m.n AS train_rows, e.n AS test_rows, b AS intercept, w AS coef_distance, NULL::DOUBLE AS coef_duration,
  mse, sqrt(mse) AS rmse, mae, CASE WHEN vy > 0 THEN 1 - mse / vy END AS r2
FROM m, e
"""

FARE_MODEL_DISTANCE_DURATION_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')},
sp AS (SELECT trip_id, distance, ({DURATION}) / 60.0 AS duration, fare,
              CASE WHEN {SPLIT_HASH} < 0.8 THEN 'train' ELSE 'test' END AS split
       FROM p WHERE ({DURATION}) IS NOT NULL),
c AS (SELECT count(*) AS n, avg(distance) AS mx, avg(duration) AS mt, avg(fare) AS my,
             covar_pop(distance, distance) AS sxx, covar_pop(distance, duration) AS sxt, covar_pop(duration, duration) AS stt,
             covar_pop(distance, fare) AS sxy, covar_pop(duration, fare) AS sty FROM sp WHERE split = 'train'),
m AS (SELECT n, (stt * sxy - sxt * sty) / (sxx * stt - sxt * sxt) AS wx, (sxx * sty - sxt * sxy) / (sxx * stt - sxt * sxt) AS wt,
             mx, mt, my FROM c),
m2 AS (SELECT n, wx, wt, my - wx * mx - wt * mt AS b FROM m),
e AS (SELECT count(*) AS n, avg((fare - b - wx * distance - wt * duration) ^ 2) AS mse,
             avg(abs(fare - b - wx * distance - wt * duration)) AS mae, var_pop(fare) AS vy FROM sp, m2 WHERE split = 'test')
SELECT 'm2' AS model, m2.n AS train_rows, e.n AS test_rows, b AS intercept, wx AS coef_distance, wt AS coef_duration,
  mse, sqrt(mse) AS rmse, mae, CASE WHEN vy > 0 THEN 1 - mse / vy END AS r2
FROM m2, e
"""

TRIP_SPEARMAN_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')},
d AS (SELECT distance, ({DURATION}) / 60.0 AS duration, fare, tip FROM p WHERE ({DURATION}) IS NOT NULL),
r AS (SELECT
  avg(rn_d) OVER (PARTITION BY distance) AS rd, avg(rn_u) OVER (PARTITION BY duration) AS ru,
  avg(rn_f) OVER (PARTITION BY fare) AS rf, avg(rn_t) OVER (PARTITION BY tip) AS rt
  FROM (SELECT *, row_number() OVER (ORDER BY distance) AS rn_d, row_number() OVER (ORDER BY duration) AS rn_u,
               row_number() OVER (ORDER BY fare) AS rn_f, row_number() OVER (ORDER BY tip) AS rn_t FROM d)),
long AS (
  SELECT 'distance' AS fi, rd AS xi, * FROM r UNION ALL SELECT 'duration', ru, * FROM r
  UNION ALL SELECT 'fare', rf, * FROM r UNION ALL SELECT 'tip', rt, * FROM r)
SELECT fi AS feature_i, fj AS feature_j,
  CASE WHEN var_pop(xi) = 0 OR var_pop(xj) = 0 THEN 'NaN'::DOUBLE ELSE corr(xi, xj) END AS rho
FROM (SELECT fi, xi, 'distance' AS fj, rd AS xj FROM long UNION ALL SELECT fi, xi, 'duration', ru FROM long
      UNION ALL SELECT fi, xi, 'fare', rf FROM long UNION ALL SELECT fi, xi, 'tip', rt FROM long)
GROUP BY fi, fj
"""

FARE_SCENARIO_PRICES_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')},
sp1 AS (SELECT *, CASE WHEN {SPLIT_HASH} < 0.8 THEN 'train' ELSE 'test' END AS split FROM clean),
m1 AS (SELECT regr_intercept(fare, distance) AS b1, regr_slope(fare, distance) AS w1 FROM sp1 WHERE split = 'train'),
sp AS (SELECT distance, ({DURATION}) / 60.0 AS duration, fare FROM p
       WHERE ({DURATION}) IS NOT NULL AND {SPLIT_HASH} < 0.8),
c AS (SELECT avg(distance) AS mx, avg(duration) AS mt, avg(fare) AS my,
             covar_pop(distance, distance) AS sxx, covar_pop(distance, duration) AS sxt, covar_pop(duration, duration) AS stt,
             covar_pop(distance, fare) AS sxy, covar_pop(duration, fare) AS sty FROM sp),
m2 AS (SELECT wx, wt, my - wx * mx - wt * mt AS b2 FROM (
  SELECT (stt * sxy - sxt * sty) / (sxx * stt - sxt * sxt) AS wx, (sxx * sty - sxt * sxy) / (sxx * stt - sxt * sxt) AS wt,
         mx, mt, my FROM c))
SELECT scenario_id, b1 + w1 * distance AS fare_m1, b2 + wx * distance + wt * duration AS fare_m2
FROM fare_scenarios, m1, m2
"""

FARE_PAIR_COMPARE_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')},
sp AS (SELECT distance, ({DURATION}) / 60.0 AS duration, fare FROM p
       WHERE ({DURATION}) IS NOT NULL AND {SPLIT_HASH} < 0.8),
c AS (SELECT avg(distance) AS mx, avg(duration) AS mt, avg(fare) AS my,
             covar_pop(distance, distance) AS sxx, covar_pop(distance, duration) AS sxt, covar_pop(duration, duration) AS stt,
             covar_pop(distance, fare) AS sxy, covar_pop(duration, fare) AS sty FROM sp),
m2 AS (SELECT wx, wt, my - wx * mx - wt * mt AS b2 FROM (
  SELECT (stt * sxy - sxt * sty) / (sxx * stt - sxt * sxt) AS wx, (sxx * sty - sxt * sxy) / (sxx * stt - sxt * sxt) AS wt,
         mx, mt, my FROM c)),
f AS (SELECT pair_id, b2 + wx * distance_1 + wt * duration_1 AS fare_1, b2 + wx * distance_2 + wt * duration_2 AS fare_2
      FROM scenario_pairs, m2)
SELECT pair_id, fare_1, fare_2,
  CASE WHEN fare_1 > fare_2 THEN 'trip1' WHEN fare_1 < fare_2 THEN 'trip2' WHEN fare_1 = fare_2 THEN 'equal' END AS higher_fare
FROM f
"""

# Typed, valid rows reduced to the newest version per trip (ingest, upsert and
# streaming ingest all end in this table).
TYPED_LATEST = f"""
{parsed('trip_records')},
typed AS (
  SELECT trip_id, CAST(pd AS TIMESTAMP) + to_seconds(ps) AS pickup_ts, CAST(dd AS TIMESTAMP) + to_seconds(ds) AS dropoff_ts,
         pd AS pickup_day, distance, fare, tip, ingest_ts
  FROM p
  WHERE pd IS NOT NULL AND ps IS NOT NULL AND dd IS NOT NULL AND ds IS NOT NULL
    AND distance IS NOT NULL AND NOT isnan(distance) AND fare IS NOT NULL AND tip IS NOT NULL AND trip_id IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingest_ts DESC) AS rn FROM typed) WHERE rn = 1
)"""

TRIP_INGEST_SQL = f"""
WITH {TYPED_LATEST}
SELECT trip_id, pickup_ts, dropoff_ts, pickup_day, distance, fare, tip, ingest_ts FROM latest
"""

HOURLY_WINDOWS_SQL = f"""
WITH {TYPED_LATEST}
SELECT date_trunc('hour', pickup_ts) AS window_start, date_trunc('hour', pickup_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS trip_count, sum(fare) AS fare_total
FROM latest GROUP BY 1, 2
"""

TRIPS_CSV_SCAN_SQL = """
SELECT trip_id, NULLIF(pickup_date, '') AS pickup_date, NULLIF(pickup_time, '') AS pickup_time,
       NULLIF(dropoff_date, '') AS dropoff_date, NULLIF(dropoff_time, '') AS dropoff_time,
       distance, fare, tip, ingest_ts
FROM trip_records
"""

FARE_MODEL_COEFFICIENTS_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')},
sp1 AS (SELECT *, CASE WHEN {SPLIT_HASH} < 0.8 THEN 'train' ELSE 'test' END AS split FROM clean),
m1 AS (SELECT regr_intercept(fare, distance) AS b1, regr_slope(fare, distance) AS w1 FROM sp1 WHERE split = 'train'),
sp AS (SELECT distance, ({DURATION}) / 60.0 AS duration, fare FROM p
       WHERE ({DURATION}) IS NOT NULL AND {SPLIT_HASH} < 0.8),
c AS (SELECT avg(distance) AS mx, avg(duration) AS mt, avg(fare) AS my,
             covar_pop(distance, distance) AS sxx, covar_pop(distance, duration) AS sxt, covar_pop(duration, duration) AS stt,
             covar_pop(distance, fare) AS sxy, covar_pop(duration, fare) AS sty FROM sp),
m2 AS (SELECT wx, wt, my - wx * mx - wt * mt AS b2 FROM (
  SELECT (stt * sxy - sxt * sty) / (sxx * stt - sxt * sxt) AS wx, (sxx * sty - sxt * sxy) / (sxx * stt - sxt * sxt) AS wt,
         mx, mt, my FROM c))
SELECT 'm1' AS model, 'intercept' AS term, b1 AS coefficient FROM m1
UNION ALL SELECT 'm1', 'distance', w1 FROM m1
UNION ALL SELECT 'm2', 'intercept', b2 FROM m2
UNION ALL SELECT 'm2', 'distance', wx FROM m2
UNION ALL SELECT 'm2', 'duration', wt FROM m2
"""

FRACTIONS = ", ".join(f"({i / 10:.1f})" for i in range(1, 11))

FARE_FRACTION_SWEEP_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')},
d AS (SELECT distance, ({DURATION}) / 60.0 AS duration, fare, {SAMPLE_HASH} AS hs, {SPLIT_HASH} AS hp
      FROM p WHERE ({DURATION}) IS NOT NULL),
fr AS (SELECT * FROM (VALUES {FRACTIONS}) f(fraction)),
x AS (SELECT fraction, d.* FROM fr JOIN d ON d.hs < fr.fraction),
sizes AS (SELECT fraction, count(*) AS sample_rows, count(*) FILTER (WHERE hp < 0.8) AS train_rows,
                 count(*) FILTER (WHERE hp >= 0.8) AS test_rows FROM x GROUP BY fraction),
m1 AS (SELECT fraction, regr_intercept(fare, distance) AS b1, regr_slope(fare, distance) AS w1 FROM x WHERE hp < 0.8 GROUP BY fraction),
c AS (SELECT fraction, avg(distance) AS mx, avg(duration) AS mt, avg(fare) AS my,
             covar_pop(distance, distance) AS sxx, covar_pop(distance, duration) AS sxt, covar_pop(duration, duration) AS stt,
             covar_pop(distance, fare) AS sxy, covar_pop(duration, fare) AS sty FROM x WHERE hp < 0.8 GROUP BY fraction),
m2 AS (SELECT fraction, wx, wt, my - wx * mx - wt * mt AS b2 FROM (
  SELECT fraction, (stt * sxy - sxt * sty) / (sxx * stt - sxt * sxt) AS wx, (sxx * sty - sxt * sxy) / (sxx * stt - sxt * sxt) AS wt,
         mx, mt, my FROM c)),
e AS (SELECT x.fraction, avg((fare - b1 - w1 * distance) ^ 2) AS mse1,
             avg((fare - b2 - wx * distance - wt * duration) ^ 2) AS mse2, var_pop(fare) AS vy
      FROM x JOIN m1 USING (fraction) JOIN m2 USING (fraction) WHERE hp >= 0.8 GROUP BY x.fraction)
SELECT CAST(s.fraction AS DOUBLE) AS fraction, 'm1' AS model, sample_rows, train_rows, test_rows,
       sqrt(mse1) AS rmse, CASE WHEN vy > 0 THEN 1 - mse1 / vy END AS r2
FROM sizes s LEFT JOIN e USING (fraction)
UNION ALL
SELECT CAST(s.fraction AS DOUBLE), 'm2', sample_rows, train_rows, test_rows,
       sqrt(mse2), CASE WHEN vy > 0 THEN 1 - mse2 / vy END
FROM sizes s LEFT JOIN e USING (fraction)
"""

TRIP_REDELIVERIES_SQL = """
WITH v AS (SELECT trip_id, ingest_ts, count(*) AS copies FROM trip_records GROUP BY ALL),
t AS (SELECT trip_id, count(*) AS versions, sum(copies) AS rows FROM v GROUP BY trip_id)
SELECT count(*) AS trips, CAST(sum(rows) AS BIGINT) AS delivered_rows,
       count(*) FILTER (WHERE rows > 1) AS redelivered_trips,
       CAST(sum(rows - versions) AS BIGINT) AS exact_copy_rows,
       count(*) FILTER (WHERE versions > 1) AS corrected_trips,
       CAST(sum(versions - 1) AS BIGINT) AS superseded_versions
FROM t
"""

FARE_BACKTEST_MONTHLY_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')},
d AS (SELECT CAST(date_trunc('month', pd) AS DATE) AS month, distance, ({DURATION}) / 60.0 AS duration, fare
      FROM p WHERE ({DURATION}) IS NOT NULL),
c AS (SELECT m.month, count(*) AS n, regr_intercept(fare, distance) AS b1, regr_slope(fare, distance) AS w1,
             avg(distance) AS mx, avg(duration) AS mt, avg(fare) AS my,
             covar_pop(distance, distance) AS sxx, covar_pop(distance, duration) AS sxt, covar_pop(duration, duration) AS stt,
             covar_pop(distance, fare) AS sxy, covar_pop(duration, fare) AS sty
      FROM (SELECT DISTINCT month FROM d) m JOIN d ON d.month < m.month GROUP BY m.month HAVING count(*) >= 30),
w AS (SELECT *, (stt * sxy - sxt * sty) / (sxx * stt - sxt * sxt) AS wx, (sxx * sty - sxt * sxy) / (sxx * stt - sxt * sxt) AS wt
      FROM c),
e AS (SELECT month, 'm1' AS model, n, fare, fare - b1 - w1 * distance AS e FROM d JOIN w USING (month)
      UNION ALL
      SELECT month, 'm2', n, fare, fare - my - wx * (distance - mx) - wt * (duration - mt) FROM d JOIN w USING (month))
SELECT month, model, n AS train_rows, count(*) AS test_rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN var_pop(fare) > 0 THEN 1 - avg(e * e) / var_pop(fare) END AS r2
FROM e GROUP BY month, model, n
"""

FARE_MODELS_IN_FORCE_SQL = f"""
WITH {CURRENT}, {CLEANING}, {parsed('clean')},
d AS (SELECT trip_id, CAST(date_trunc('month', pd) AS DATE) AS month, distance, ({DURATION}) / 60.0 AS duration, fare
      FROM p WHERE ({DURATION}) IS NOT NULL),
c AS (SELECT month, avg(distance) AS mx, avg(duration) AS mt, avg(fare) AS my,
             covar_pop(distance, distance) AS sxx, covar_pop(distance, duration) AS sxt, covar_pop(duration, duration) AS stt,
             covar_pop(distance, fare) AS sxy, covar_pop(duration, fare) AS sty
      FROM d GROUP BY month HAVING count(*) >= 30),
w AS (SELECT *, (stt * sxy - sxt * sty) / (sxx * stt - sxt * sxt) AS wx, (sxx * sty - sxt * sxy) / (sxx * stt - sxt * sxt) AS wt
      FROM c WHERE sxx * stt - sxt * sxt > 1e-9 * sxx * stt),
f AS (SELECT m.month, max(w.month) AS model_month FROM (SELECT DISTINCT month FROM d) m JOIN w ON w.month < m.month GROUP BY m.month)
SELECT trip_id, fare, model_month, my + wx * (distance - mx) + wt * (duration - mt) AS prediction
FROM d LEFT JOIN f USING (month) LEFT JOIN w ON w.month = model_month
"""

TRIPS_UNDER_WAY_DAILY_SQL = f"""
WITH {TYPED_LATEST},
t AS (SELECT pickup_ts AS a, dropoff_ts AS b FROM latest
      WHERE dropoff_ts > pickup_ts AND dropoff_ts <= pickup_ts + INTERVAL 24 HOUR),
parts AS (SELECT a, least(b, date_trunc('day', a) + INTERVAL 1 DAY) AS b FROM t
          UNION ALL
          SELECT date_trunc('day', b), b FROM t WHERE date_trunc('day', b) > a AND b > date_trunc('day', b)),
e AS (SELECT CAST(a AS DATE) AS day, a AS ts, 1 AS d FROM parts UNION ALL SELECT CAST(a AS DATE), b, -1 FROM parts),
s AS (SELECT DISTINCT day, ts, sum(d) OVER (PARTITION BY day ORDER BY ts) AS n FROM e),
m AS (SELECT day, max(n) AS most_trips FROM s GROUP BY day)
SELECT day, CAST(most_trips AS BIGINT) AS most_trips, min(ts) AS first_reached,
       (SELECT sum(epoch(b - a)) FROM parts WHERE CAST(a AS DATE) = m.day) / 86400.0 AS average_trips
FROM m JOIN s USING (day) WHERE n = most_trips GROUP BY day, most_trips
"""

DEMAND_FORECAST_SQL = f"""
WITH {TYPED_LATEST},
hours AS (SELECT CAST(d AS DATE) AS day, h AS pickup_hour
          FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2018-01-08', INTERVAL 1 DAY) r(d), range(24) s(h)),
demand AS (SELECT day, pickup_hour, count(trip_id) AS n
           FROM hours LEFT JOIN latest ON pickup_day = day AND hour(pickup_ts) = pickup_hour AND day <= DATE '2017-12-31'
           GROUP BY day, pickup_hour)
SELECT t.day, CAST(t.pickup_hour AS INT) AS pickup_hour, sum(e.n) / 4.0 AS forecast,
       CASE WHEN t.day <= DATE '2017-12-31' THEN any_value(t.n) END AS actual
FROM demand t JOIN demand e ON e.pickup_hour = t.pickup_hour AND t.day - e.day IN (7, 14, 21, 28)
WHERE t.day >= DATE '2016-01-29' GROUP BY t.day, t.pickup_hour
"""
