"""DuckDB statements that state what the storm jobs return.

They run over the same Parquet tables registered as views under their own
names (``storm_events``, ``label_map``, ``event_types``, ``rank_codes``,
``magnitude_codes``) and serve as independent tests of the Spark jobs.  Each
constant is named for the job whose result it computes.
"""

# Event date: month/day/four-digit year, a space and h:m:s, else null.
EVENT_DATE = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y %H:%M:%S') AS DATE) END"
)
EVENT_TS = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$') "
    "THEN try_strptime({c}, '%m/%d/%Y %H:%M:%S') END"
)
# Truncation toward zero into int, null outside the int range.
AS_INT = "CASE WHEN {c} > -2147483649.0 AND {c} < 2147483648.0 THEN CAST(trunc({c}) AS INTEGER) END"

CLEAN_CTE = f"""
WITH lm AS (SELECT DISTINCT evtype, event_type FROM label_map),
pc AS (SELECT DISTINCT code, multiplier FROM magnitude_codes WHERE damage = 'property'),
cc AS (SELECT DISTINCT code, multiplier FROM magnitude_codes WHERE damage = 'crop'),
clean AS (
  SELECT {EVENT_DATE.format(c="s.bgn_date")} AS date,
         coalesce(lm.event_type, 'Unmapped') AS event_type,
         {AS_INT.format(c="s.fatalities")} AS fatalities,
         {AS_INT.format(c="s.injuries")} AS injuries,
         CAST(CAST(s.propdmg AS DECIMAL(27,11)) * CAST(pc.multiplier AS DECIMAL(10,0)) AS DECIMAL(31,2)) AS prop_dmg,
         CAST(CAST(s.cropdmg AS DECIMAL(27,11)) * CAST(cc.multiplier AS DECIMAL(10,0)) AS DECIMAL(31,2)) AS crop_dmg,
         s.state AS state,
         s.f_scale AS f_scale,
         greatest({EVENT_DATE.format(c="s.bgn_date")}, {EVENT_DATE.format(c="s.end_date")}) AS last_date,
         s.loaded_at AS loaded_at,
         s.propdmgexp AS prop_code,
         s.cropdmgexp AS crop_code
  FROM storm_events s
  LEFT JOIN lm ON s.evtype = lm.evtype
  JOIN pc ON s.propdmgexp = pc.code
  JOIN cc ON s.cropdmgexp = cc.code
),
recent AS (SELECT * FROM clean WHERE date > DATE '1992-12-31'),
totals AS (
  SELECT event_type,
         CASE WHEN count(fatalities) = count(*) THEN sum(fatalities) END AS fatalities,
         CASE WHEN count(injuries) = count(*) THEN sum(injuries) END AS injuries,
         CASE WHEN count(prop_dmg) = count(*) THEN sum(prop_dmg) END AS prop_dmg,
         CASE WHEN count(crop_dmg) = count(*) THEN sum(crop_dmg) END AS crop_dmg
  FROM recent GROUP BY event_type
),
ranked AS (
  SELECT measure, event_type, total,
         CAST(row_number() OVER (PARTITION BY measure ORDER BY total DESC NULLS LAST, event_type) AS INTEGER) AS rank
  FROM (
    SELECT 'fatalities' AS measure, event_type, CAST(fatalities AS DOUBLE) AS total, 1000.0 AS unit FROM totals
    UNION ALL SELECT 'injuries', event_type, CAST(injuries AS DOUBLE), 1000.0 FROM totals
    UNION ALL SELECT 'prop_dmg', event_type, CAST(prop_dmg AS DOUBLE), 1000000000.0 FROM totals
    UNION ALL SELECT 'crop_dmg', event_type, CAST(crop_dmg AS DOUBLE), 1000000000.0 FROM totals
  )
),
top7 AS (
  SELECT measure, rank, event_type,
         total / CASE WHEN measure IN ('fatalities', 'injuries') THEN 1000.0 ELSE 1000000000.0 END AS total
  FROM ranked WHERE rank <= 7
),
types_per_year AS (
  SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT event_type) AS n_types FROM clean GROUP BY 1
)
"""

CLEAN_EVENTS_SQL = CLEAN_CTE + """
SELECT date, event_type, fatalities, injuries, CAST(prop_dmg AS DOUBLE) AS prop_dmg,
       CAST(crop_dmg AS DOUBLE) AS crop_dmg FROM clean
"""

FILTER_AFTER_DATE_SQL = CLEAN_CTE + """
SELECT date, event_type, fatalities, injuries, CAST(prop_dmg AS DOUBLE) AS prop_dmg,
       CAST(crop_dmg AS DOUBLE) AS crop_dmg FROM recent
"""

SORT_BY_DATE_SQL = CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY date, event_type, fatalities NULLS LAST, injuries NULLS LAST,
                               prop_dmg NULLS LAST, crop_dmg NULLS LAST) AS INTEGER) AS position,
       date, event_type, fatalities, injuries, CAST(prop_dmg AS DOUBLE) AS prop_dmg, CAST(crop_dmg AS DOUBLE) AS crop_dmg
FROM recent
ORDER BY position LIMIT 100
"""

TABLE_PREVIEW_SQL = CLEAN_CTE + """
SELECT date, event_type, fatalities, injuries, CAST(prop_dmg AS DOUBLE) AS prop_dmg, CAST(crop_dmg AS DOUBLE) AS crop_dmg,
       (SELECT count(*) FROM recent) AS n_rows, 6 AS n_cols
FROM recent
ORDER BY date, event_type, fatalities NULLS LAST, injuries NULLS LAST, prop_dmg NULLS LAST, crop_dmg NULLS LAST
LIMIT 10
"""

PARSE_EVENT_DATES_SQL = f"""
SELECT bgn_date, {EVENT_TS.format(c="bgn_date")} AS event_ts, {EVENT_DATE.format(c="bgn_date")} AS event_date
FROM (SELECT DISTINCT bgn_date FROM storm_events)
"""

CAST_CASUALTY_COUNTS_SQL = f"""
SELECT value, {AS_INT.format(c="value")} AS as_int, count(*) AS n_rows
FROM (SELECT fatalities AS value FROM storm_events UNION ALL SELECT injuries FROM storm_events)
GROUP BY value
"""

LABEL_FREQUENCY_SQL = "SELECT evtype, count(*) AS n FROM storm_events GROUP BY evtype"

_RANKED_LABELS = """
WITH f AS (SELECT evtype, count(*) AS n FROM storm_events GROUP BY evtype),
r AS (SELECT evtype, n, CAST(row_number() OVER (ORDER BY n DESC, lower(evtype), evtype) AS INTEGER) AS rank FROM f),
k AS (SELECT r.evtype, r.n, r.rank, CAST(coalesce(c.type_key, 49) AS INTEGER) AS type_key
      FROM r LEFT JOIN rank_codes c ON r.rank = c.rank)
"""

ASSIGN_BY_FREQUENCY_RANK_SQL = _RANKED_LABELS + "SELECT evtype, n, rank, type_key FROM k"

JOIN_TAXONOMY_SQL = _RANKED_LABELS + """
SELECT k.evtype, k.type_key, t.event_type FROM k JOIN event_types t ON k.type_key = t.type_key
"""

NORMALIZE_BY_RANK_CODEBOOK_SQL = _RANKED_LABELS + """
SELECT s.refnum, s.evtype, t.event_type
FROM storm_events s JOIN k ON s.evtype = k.evtype JOIN event_types t ON k.type_key = t.type_key
"""

JOIN_LABEL_MAP_SQL = """
SELECT s.refnum, s.evtype, m.event_type
FROM storm_events s JOIN (SELECT DISTINCT evtype, event_type FROM label_map) m ON s.evtype = m.evtype
"""

NORMALIZE_EVENT_TYPES_SQL = """
SELECT s.refnum, s.evtype, coalesce(m.event_type, 'Unmapped') AS event_type
FROM storm_events s LEFT JOIN (SELECT DISTINCT evtype, event_type FROM label_map) m ON s.evtype = m.evtype
"""

LABEL_CARDINALITY_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT evtype) AS n_labels,
       (SELECT count(DISTINCT event_type) FROM event_types WHERE event_type <> 'Unmapped') AS n_official
FROM storm_events
"""

UNMAPPED_SHARE_SQL = CLEAN_CTE + """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE event_type = 'Unmapped') AS n_unmapped,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE event_type = 'Unmapped') AS DOUBLE) / count(*) END AS share
FROM clean
"""

UNMAPPED_ROWS_BY_YEAR_SQL = CLEAN_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE event_type = 'Unmapped') AS n_unmapped,
       CAST(count(*) FILTER (WHERE event_type = 'Unmapped') AS DOUBLE) / count(*) AS share
FROM clean GROUP BY 1
"""

UNMAPPED_LABEL_REPORT_SQL = f"""
SELECT evtype, count(*) AS n_rows, min({EVENT_DATE.format(c="bgn_date")}) AS first_date,
       max({EVENT_DATE.format(c="bgn_date")}) AS last_date
FROM storm_events WHERE evtype NOT IN (SELECT evtype FROM label_map)
GROUP BY evtype
"""

LABEL_VARIANTS_PER_TYPE_SQL = """
SELECT coalesce(m.event_type, 'Unmapped') AS event_type, count(DISTINCT s.evtype) AS n_spellings, count(*) AS n_rows
FROM storm_events s LEFT JOIN (SELECT DISTINCT evtype, event_type FROM label_map) m ON s.evtype = m.evtype
GROUP BY 1
"""

ENCODE_CATEGORIES_SQL = CLEAN_CTE + """
SELECT event_type, CAST(row_number() OVER (ORDER BY event_type) AS INTEGER) AS code, n_rows
FROM (SELECT event_type, count(*) AS n_rows FROM clean GROUP BY event_type)
"""

DISTINCT_YEAR_TYPE_SQL = CLEAN_CTE + "SELECT DISTINCT CAST(year(date) AS INTEGER) AS year, event_type FROM clean"

TYPES_PER_YEAR_SQL = CLEAN_CTE + "SELECT year, n_types FROM types_per_year"

COVERAGE_CUTOFF_SQL = CLEAN_CTE + """
, y AS (SELECT * FROM types_per_year WHERE year IS NOT NULL),
f AS (SELECT min(year) FILTER (WHERE n_types > 3) AS first_year FROM y)
SELECT CAST(f.first_year AS INTEGER) AS first_year,
       (SELECT count(*) FROM y WHERE f.first_year IS NULL OR y.year < f.first_year) AS n_sparse_years,
       (SELECT count(*) FROM y) AS n_years
FROM f
"""

MEASURE_RATIO_SQL = CLEAN_CTE + """
SELECT CASE WHEN sum(fatalities) <> 0 THEN CAST(sum(injuries) AS DOUBLE) / CAST(sum(fatalities) AS DOUBLE) END
         AS injuries_per_fatality,
       CASE WHEN sum(crop_dmg) <> 0 THEN CAST(sum(prop_dmg) AS DOUBLE) / CAST(sum(crop_dmg) AS DOUBLE) END
         AS prop_per_crop
FROM recent
"""

GROUPED_SUMS_SQL = CLEAN_CTE + """
SELECT event_type, CAST(fatalities AS BIGINT) AS fatalities, CAST(injuries AS BIGINT) AS injuries,
       CAST(prop_dmg AS DOUBLE) AS prop_dmg, CAST(crop_dmg AS DOUBLE) AS crop_dmg FROM totals
"""

SORT_DESCENDING_SQL = CLEAN_CTE + "SELECT measure, event_type, total, rank FROM ranked"

TOP_K_SQL = CLEAN_CTE + "SELECT measure, rank, event_type, total FROM top7"

TOP_FATALITIES_SQL = CLEAN_CTE + """
SELECT rank, event_type, total AS total_fatalities FROM top7 WHERE measure = 'fatalities'
"""
TOP_INJURIES_SQL = CLEAN_CTE + """
SELECT rank, event_type, total AS total_injuries FROM top7 WHERE measure = 'injuries'
"""
TOP_PROPERTY_DAMAGE_SQL = CLEAN_CTE + """
SELECT rank, event_type, total AS total_prop_dmg FROM top7 WHERE measure = 'prop_dmg'
"""
TOP_CROP_DAMAGE_SQL = CLEAN_CTE + """
SELECT rank, event_type, total AS total_crop_dmg FROM top7 WHERE measure = 'crop_dmg'
"""

HEALTH_OVERLAP_SQL = CLEAN_CTE + """
SELECT event_type FROM top7 WHERE measure = 'fatalities'
INTERSECT SELECT event_type FROM top7 WHERE measure = 'injuries'
"""
ECONOMIC_OVERLAP_SQL = CLEAN_CTE + """
SELECT event_type FROM top7 WHERE measure = 'prop_dmg'
INTERSECT SELECT event_type FROM top7 WHERE measure = 'crop_dmg'
"""

REPORT_TABLES_SQL = CLEAN_CTE + """
SELECT 'coverage' AS panel, year AS position, CAST(year AS VARCHAR) AS label, CAST(n_types AS DOUBLE) AS value
FROM types_per_year WHERE year IS NOT NULL
UNION ALL
SELECT measure, rank, event_type, total FROM top7
"""

STORM_IMPACT_REPORT_SQL = CLEAN_CTE + """
, both_lists AS (
  SELECT 'health_overlap' AS panel, event_type FROM (
    SELECT event_type FROM top7 WHERE measure = 'fatalities'
    INTERSECT SELECT event_type FROM top7 WHERE measure = 'injuries')
  UNION ALL
  SELECT 'economic_overlap', event_type FROM (
    SELECT event_type FROM top7 WHERE measure = 'prop_dmg'
    INTERSECT SELECT event_type FROM top7 WHERE measure = 'crop_dmg')
)
SELECT 'coverage' AS panel, year AS position, CAST(year AS VARCHAR) AS label, CAST(n_types AS DOUBLE) AS value
FROM types_per_year WHERE year IS NOT NULL
UNION ALL SELECT measure, rank, event_type, total FROM top7
UNION ALL SELECT panel, CAST(row_number() OVER (PARTITION BY panel ORDER BY event_type) AS INTEGER), event_type,
                 CAST(NULL AS DOUBLE) FROM both_lists
"""

DISTINCT_LEVELS_SQL = """
SELECT 'property' AS damage, propdmgexp AS code, count(*) AS n_rows FROM storm_events
WHERE propdmgexp IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'crop', cropdmgexp, count(*) FROM storm_events WHERE cropdmgexp IS NOT NULL GROUP BY 2
"""

JOIN_PROPERTY_MULTIPLIER_SQL = """
SELECT s.refnum, s.propdmg AS amount, s.propdmgexp AS code, CAST(c.multiplier AS BIGINT) AS multiplier
FROM storm_events s JOIN (SELECT DISTINCT code, multiplier FROM magnitude_codes WHERE damage = 'property') c
  ON s.propdmgexp = c.code
"""
JOIN_CROP_MULTIPLIER_SQL = """
SELECT s.refnum, s.cropdmg AS amount, s.cropdmgexp AS code, CAST(c.multiplier AS BIGINT) AS multiplier
FROM storm_events s JOIN (SELECT DISTINCT code, multiplier FROM magnitude_codes WHERE damage = 'crop') c
  ON s.cropdmgexp = c.code
"""
DECODE_PROPERTY_DAMAGE_SQL = """
SELECT s.refnum, CAST(CAST(CAST(s.propdmg AS DECIMAL(27,11)) * CAST(c.multiplier AS DECIMAL(10,0)) AS DECIMAL(31,2)) AS DOUBLE) AS prop_dmg
FROM storm_events s JOIN (SELECT DISTINCT code, multiplier FROM magnitude_codes WHERE damage = 'property') c
  ON s.propdmgexp = c.code
"""
DECODE_CROP_DAMAGE_SQL = """
SELECT s.refnum, CAST(CAST(CAST(s.cropdmg AS DECIMAL(27,11)) * CAST(c.multiplier AS DECIMAL(10,0)) AS DECIMAL(31,2)) AS DOUBLE) AS crop_dmg
FROM storm_events s JOIN (SELECT DISTINCT code, multiplier FROM magnitude_codes WHERE damage = 'crop') c
  ON s.cropdmgexp = c.code
"""

MAGNITUDE_CODE_IMPACT_SQL = """
WITH g AS (
  SELECT 'property' AS damage, propdmgexp AS code, propdmg AS amount FROM storm_events
  UNION ALL
  SELECT 'crop', cropdmgexp, cropdmg FROM storm_events
)
SELECT g.damage, g.code, count(*) AS n_rows,
       CAST(sum(CAST(CAST(g.amount AS DECIMAL(27,11)) * CAST(c.multiplier AS DECIMAL(10,0)) AS DECIMAL(31,2))) AS DOUBLE) AS dollars
FROM g LEFT JOIN (SELECT DISTINCT damage, code, multiplier FROM magnitude_codes) c
  ON g.damage = c.damage AND g.code = c.code
GROUP BY 1, 2
"""

_FLAGS = f"""
WITH f AS (
  SELECT s.*, {EVENT_DATE.format(c="s.bgn_date")} AS event_date,
         s.propdmgexp IN (SELECT code FROM magnitude_codes WHERE damage = 'property') AS prop_ok,
         s.cropdmgexp IN (SELECT code FROM magnitude_codes WHERE damage = 'crop') AS crop_ok
  FROM storm_events s
)
"""

QUARANTINE_BAD_ROWS_SQL = _FLAGS + """
SELECT refnum, bgn_date, evtype, propdmgexp, cropdmgexp,
       list_filter([CASE WHEN event_date IS NULL THEN 'bad_date' END,
                    CASE WHEN prop_ok IS NOT TRUE THEN 'bad_prop_code' END,
                    CASE WHEN crop_ok IS NOT TRUE THEN 'bad_crop_code' END], lambda x: x IS NOT NULL) AS reasons
FROM f WHERE event_date IS NULL OR prop_ok IS NOT TRUE OR crop_ok IS NOT TRUE
"""

VALIDATE_RAW_EVENTS_SQL = _FLAGS + """
, c AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE event_date IS NULL) AS bad_date,
    count(*) FILTER (WHERE prop_ok IS NOT TRUE) AS bad_prop_code,
    count(*) FILTER (WHERE crop_ok IS NOT TRUE) AS bad_crop_code,
    count(*) FILTER (WHERE fatalities IS NULL) AS null_fatalities,
    count(*) FILTER (WHERE injuries IS NULL) AS null_injuries,
    count(*) FILTER (WHERE fatalities <> floor(fatalities) OR injuries <> floor(injuries)) AS fractional_count,
    count(*) FILTER (WHERE NOT (fatalities > -2147483649.0 AND fatalities < 2147483648.0)
                        OR NOT (injuries > -2147483649.0 AND injuries < 2147483648.0)) AS count_out_of_range,
    count(*) FILTER (WHERE propdmg IS NULL) AS null_propdmg,
    count(*) FILTER (WHERE cropdmg IS NULL) AS null_cropdmg,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM storm_events)) AS repeated_row,
    count(*) FILTER (WHERE evtype NOT IN (SELECT evtype FROM label_map)) AS unmapped_label
  FROM f
)
SELECT check_name AS "check", CAST(n AS BIGINT) AS n_rows FROM c
UNPIVOT (n FOR check_name IN (rows, bad_date, bad_prop_code, bad_crop_code, null_fatalities, null_injuries,
  fractional_count, count_out_of_range, null_propdmg, null_cropdmg, repeated_row, unmapped_label))
"""

REPEATED_RECORD_REPORT_SQL = """
SELECT r.refnum, r.source_file, n_copies
FROM (SELECT s AS r, count(*) AS n_copies FROM storm_events s GROUP BY s HAVING count(*) > 1)
"""

LOAD_AUDIT_BY_FILE_SQL = _FLAGS + """
, d AS (SELECT r.source_file, n FROM (SELECT s AS r, count(*) AS n FROM storm_events s GROUP BY s))
SELECT f.source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE event_date IS NULL OR prop_ok IS NOT TRUE OR crop_ok IS NOT TRUE) AS n_quarantined,
       (SELECT sum(n - 1) FROM d WHERE d.source_file = f.source_file) AS n_repeated,
       min(event_date) AS min_date, max(event_date) AS max_date,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM f GROUP BY f.source_file
"""

YEARLY_IMPACT_BY_TYPE_SQL = CLEAN_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, event_type, count(*) AS n_events,
       CASE WHEN count(fatalities) = count(*) THEN CAST(sum(fatalities) AS BIGINT) END AS fatalities,
       CASE WHEN count(injuries) = count(*) THEN CAST(sum(injuries) AS BIGINT) END AS injuries,
       CASE WHEN count(prop_dmg) = count(*) THEN CAST(sum(prop_dmg) AS DOUBLE) END AS prop_dmg,
       CASE WHEN count(crop_dmg) = count(*) THEN CAST(sum(crop_dmg) AS DOUBLE) END AS crop_dmg
FROM clean WHERE date IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_EVENT_COUNTS_SQL = CLEAN_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS n_events,
       count(DISTINCT event_type) AS n_types,
       count(*) FILTER (WHERE CAST(fatalities AS BIGINT) + injuries > 0) AS n_harmful
FROM recent GROUP BY 1, 2
"""

TOP_TYPES_PER_STATE_SQL = CLEAN_CTE + """
SELECT state, rank, event_type, casualties FROM (
  SELECT state, event_type, casualties,
         CAST(row_number() OVER (PARTITION BY state ORDER BY casualties DESC, event_type) AS INTEGER) AS rank
  FROM (SELECT state, event_type,
               CAST(coalesce(sum(coalesce(fatalities, 0) + coalesce(injuries, 0)), 0) AS BIGINT) AS casualties
        FROM recent GROUP BY 1, 2)
) WHERE rank <= 3
"""

TOP_TYPES_PER_YEAR_SQL = CLEAN_CTE + """
SELECT year, rank, event_type, fatalities FROM (
  SELECT year, event_type, fatalities,
         CAST(row_number() OVER (PARTITION BY year ORDER BY fatalities DESC, event_type) AS INTEGER) AS rank
  FROM (SELECT CAST(year(date) AS INTEGER) AS year, event_type,
               CAST(coalesce(sum(fatalities), 0) AS BIGINT) AS fatalities
        FROM recent GROUP BY 1, 2)
) WHERE rank <= 3
"""

IMPACT_SHARE_BY_TYPE_SQL = CLEAN_CTE + """
, s AS (SELECT event_type, sum(fatalities) AS f, sum(injuries) AS i, sum(prop_dmg) AS p, sum(crop_dmg) AS c
        FROM recent GROUP BY 1),
g AS (SELECT sum(fatalities) AS f, sum(injuries) AS i, sum(prop_dmg) AS p, sum(crop_dmg) AS c FROM recent)
SELECT s.event_type,
  CASE WHEN g.f <> 0 THEN CAST(coalesce(s.f, 0) AS DOUBLE) / CAST(g.f AS DOUBLE) END AS fatalities_share,
  CASE WHEN g.i <> 0 THEN CAST(coalesce(s.i, 0) AS DOUBLE) / CAST(g.i AS DOUBLE) END AS injuries_share,
  CASE WHEN g.p <> 0 THEN CAST(coalesce(s.p, 0) AS DOUBLE) / CAST(g.p AS DOUBLE) END AS prop_dmg_share,
  CASE WHEN g.c <> 0 THEN CAST(coalesce(s.c, 0) AS DOUBLE) / CAST(g.c AS DOUBLE) END AS crop_dmg_share
FROM s, g
"""

HARM_PER_EVENT_BY_TYPE_SQL = CLEAN_CTE + """
SELECT event_type, count(*) AS n_events,
       count(*) FILTER (WHERE coalesce(fatalities, 0) + coalesce(injuries, 0) > 0) AS n_harmful,
       CAST(sum(CAST(coalesce(fatalities, 0) AS BIGINT) + coalesce(injuries, 0)) AS DOUBLE) / count(*)
         AS casualties_per_event
FROM recent GROUP BY 1
"""

DAMAGE_BY_DECADE_SQL = CLEAN_CTE + """
SELECT CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade, event_type,
       CAST(coalesce(sum(prop_dmg), 0) + coalesce(sum(crop_dmg), 0) AS DOUBLE) / 1000000000.0 AS damage_bn
FROM clean WHERE date IS NOT NULL GROUP BY 1, 2
"""

IMPACT_BY_FUJITA_RATING_SQL = CLEAN_CTE + """
SELECT CAST(f_scale AS INTEGER) AS f_scale, count(*) AS n_events,
       count(*) FILTER (WHERE coalesce(fatalities, 0) + coalesce(injuries, 0) > 0) AS n_harmful,
       CAST(coalesce(sum(fatalities), 0) AS BIGINT) AS fatalities,
       CAST(coalesce(sum(injuries), 0) AS BIGINT) AS injuries,
       CAST(sum(CAST(coalesce(fatalities, 0) AS BIGINT) + coalesce(injuries, 0)) AS DOUBLE) / count(*)
         AS casualties_per_event,
       CAST(coalesce(sum(prop_dmg), 0) AS DOUBLE) / 1000000000.0 AS prop_dmg_bn,
       CAST(coalesce(sum(crop_dmg), 0) AS DOUBLE) / 1000000000.0 AS crop_dmg_bn
FROM recent WHERE f_scale IS NOT NULL GROUP BY 1
"""

IMPACT_BY_STATE_SQL = CLEAN_CTE + """
SELECT state, count(*) AS n_events,
       CAST(coalesce(sum(fatalities), 0) AS BIGINT) AS fatalities,
       CAST(coalesce(sum(injuries), 0) AS BIGINT) AS injuries,
       CAST(coalesce(sum(prop_dmg), 0) AS DOUBLE) / 1000000000.0 AS prop_dmg_bn,
       CAST(coalesce(sum(crop_dmg), 0) AS DOUBLE) / 1000000000.0 AS crop_dmg_bn
FROM recent GROUP BY 1
"""

STAGE_RAW_EVENTS_SQL = f"""
SELECT *, {EVENT_DATE.format(c="bgn_date")} AS event_date,
       CAST(year({EVENT_DATE.format(c="bgn_date")}) AS INTEGER) AS event_year
FROM storm_events
"""

# The streaming jobs end in the same tables as their batch counterparts.
STREAM_CLEAN_EVENTS_SQL = CLEAN_EVENTS_SQL
STREAM_TYPE_TOTALS_SQL = GROUPED_SUMS_SQL
STREAM_REPORT_REFRESH_SQL = TOP_K_SQL
STREAM_REPEATED_RECORDS_SQL = REPEATED_RECORD_REPORT_SQL

STREAM_FIRST_SEEN_LABELS_SQL = """
SELECT evtype, min(loaded_at) AS first_loaded, arg_min(source_file, (loaded_at, source_file)) AS first_file,
       count(*) AS n_rows
FROM storm_events GROUP BY evtype
"""

_LATE = f"""
WITH d AS (SELECT *, {EVENT_DATE.format(c="bgn_date")} AS event_date FROM storm_events),
per_load AS (SELECT loaded_at, max(event_date) AS mx FROM d GROUP BY loaded_at),
prior AS (SELECT loaded_at, max(mx) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS prior_max FROM per_load),
flagged AS (
  SELECT d.*, coalesce(d.event_date < p.prior_max - INTERVAL 30 DAY, false) AS late
  FROM d JOIN prior p ON d.loaded_at = p.loaded_at WHERE d.event_date IS NOT NULL
)
"""

STREAM_LATE_EVENTS_SQL = _LATE + """
SELECT CAST(year(event_date) AS INTEGER) AS event_year, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late
FROM flagged GROUP BY 1
"""

STREAM_DAILY_TYPE_COUNTS_SQL = _LATE.replace("WITH d AS", "WITH lm AS (SELECT DISTINCT evtype, event_type FROM label_map), d AS") + """
SELECT f.event_date AS date, coalesce(lm.event_type, 'Unmapped') AS event_type, count(*) AS n_events
FROM flagged f
LEFT JOIN lm ON f.evtype = lm.evtype
WHERE NOT f.late AND f.event_date > DATE '1992-12-31'
  AND f.propdmgexp IN (SELECT code FROM magnitude_codes WHERE damage = 'property')
  AND f.cropdmgexp IN (SELECT code FROM magnitude_codes WHERE damage = 'crop')
GROUP BY 1, 2
"""

MAPPING_AGREEMENT_SQL = _RANKED_LABELS + """
SELECT coalesce(m.event_type, 'Unmapped') AS event_type, count(*) AS n_rows,
       count(*) FILTER (WHERE coalesce(m.event_type, 'Unmapped') = t.event_type) AS n_agree,
       CAST(count(*) FILTER (WHERE coalesce(m.event_type, 'Unmapped') = t.event_type) AS DOUBLE) / count(*)
         AS agreement
FROM storm_events s
LEFT JOIN (SELECT DISTINCT evtype, event_type FROM label_map) m ON s.evtype = m.evtype
JOIN k ON s.evtype = k.evtype JOIN event_types t ON k.type_key = t.type_key
GROUP BY 1
"""

# Level order of magnitude codes: '-', '?', '+', other symbols by code point,
# digits, then letters with lower case before upper case; shorter prefix first.
_LEVEL_KEY = """list_transform(CASE WHEN code = '' THEN [] ELSE string_split(code, '') END, lambda ch:
  CASE WHEN ch = '-' THEN 0 WHEN ch = '?' THEN 1 WHEN ch = '+' THEN 2
       WHEN regexp_matches(ch, '^[0-9]$') THEN 2000000 + unicode(ch)
       WHEN regexp_matches(ch, '^[a-z]$') THEN 3000000 + (unicode(ch) - 97) * 2
       WHEN regexp_matches(ch, '^[A-Z]$') THEN 3000000 + (unicode(lower(ch)) - 97) * 2 + 1
       ELSE 10 + unicode(ch) END)"""

SORT_COLLATED_SQL = f"""
WITH levels AS (
  SELECT DISTINCT 'property' AS damage, propdmgexp AS code FROM storm_events WHERE propdmgexp IS NOT NULL
  UNION SELECT DISTINCT 'crop', cropdmgexp FROM storm_events WHERE cropdmgexp IS NOT NULL
)
SELECT damage, code,
       CAST(row_number() OVER (PARTITION BY damage ORDER BY {_LEVEL_KEY}, code) AS INTEGER) AS position
FROM levels
"""

_RAW = """SELECT refnum, bgn_date, evtype, fatalities, injuries, propdmg, propdmgexp, cropdmg, cropdmgexp
FROM storm_events"""

DERIVE_COLUMNS_SQL = f"""
SELECT refnum, bgn_date, evtype, {AS_INT.format(c="fatalities")} AS fatalities, {AS_INT.format(c="injuries")} AS injuries,
       propdmg, propdmgexp, cropdmg, cropdmgexp, {EVENT_DATE.format(c="bgn_date")} AS date
FROM storm_events
"""
DROP_COLUMNS_SQL = "SELECT refnum, evtype, fatalities, injuries FROM storm_events"
RENAME_COLUMNS_SQL = """
SELECT refnum, bgn_date, evtype AS raw_label, fatalities, injuries, propdmg AS prop_amount, propdmgexp,
       cropdmg AS crop_amount, cropdmgexp FROM storm_events
"""
PARSE_TIMESTAMP_SQL = f"SELECT refnum, bgn_date, {EVENT_TS.format(c='bgn_date')} AS event_ts FROM storm_events"
TIMESTAMP_TO_DATE_SQL = f"SELECT refnum, bgn_date, {EVENT_DATE.format(c='bgn_date')} AS event_date FROM storm_events"
EXTRACT_YEAR_SQL = f"""
SELECT refnum, bgn_date, CAST(year({EVENT_DATE.format(c='bgn_date')}) AS INTEGER) AS year FROM storm_events
"""
CAST_TO_INTEGER_SQL = f"""
SELECT refnum, fatalities, {AS_INT.format(c="fatalities")} AS fatalities_int,
       injuries, {AS_INT.format(c="injuries")} AS injuries_int FROM storm_events
"""
MULTIPLY_COLUMNS_SQL = """
SELECT s.refnum, s.propdmg AS amount, s.propdmgexp AS code, CAST(c.multiplier AS BIGINT) AS multiplier,
       CAST(CAST(CAST(s.propdmg AS DECIMAL(27,11)) * CAST(c.multiplier AS DECIMAL(10,0)) AS DECIMAL(31,2)) AS DOUBLE) AS dollars
FROM storm_events s JOIN (SELECT DISTINCT code, multiplier FROM magnitude_codes WHERE damage = 'property') c
  ON s.propdmgexp = c.code
"""
SCALE_UNITS_SQL = CLEAN_CTE + """
SELECT event_type, CAST(fatalities AS DOUBLE) / 1000.0 AS fatalities, CAST(injuries AS DOUBLE) / 1000.0 AS injuries,
       CAST(prop_dmg AS DOUBLE) / 1000000000.0 AS prop_dmg, CAST(crop_dmg AS DOUBLE) / 1000000000.0 AS crop_dmg
FROM totals
"""


def statements(constants: dict | None = None) -> dict[str, str]:
    """Job name to statement, for every job of this module (or of the given constants) that has one."""
    out = {}
    for name, value in (globals() if constants is None else constants).items():
        if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_"):
            out[name[: -len("_SQL")].lower()] = value
    return out
