"""DuckDB statements that state what the jobs in :mod:`squall.plans.patterns` return.

They take other ways than the jobs: days are listed one by one and rows are joined with themselves.
"""

from __future__ import annotations

from squall.plans import reference_sql
from squall.plans.reference_sql import CLEAN_CTE

SEVERE_OUTBREAKS_SQL = CLEAN_CTE + """,
covered AS (SELECT DISTINCT state, event_type, CAST(unnest(generate_series(date, last_date, INTERVAL 1 DAY)) AS DATE) AS day FROM recent),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY state, event_type ORDER BY day) AS INTEGER) AS run FROM covered),
spans AS (SELECT state, event_type, min(day) AS first_date, max(day) AS last_date FROM runs GROUP BY state, event_type, run)
SELECT s.state, s.event_type, s.first_date, s.last_date, count(*) AS n_events, CAST(coalesce(sum(r.fatalities), 0) AS BIGINT) AS fatalities,
       CAST(coalesce(sum(r.injuries), 0) AS BIGINT) AS injuries,
       CAST(sum(coalesce(r.prop_dmg, 0) + coalesce(r.crop_dmg, 0)) AS DOUBLE) AS damage
FROM spans s JOIN recent r ON r.state = s.state AND r.event_type = s.event_type AND r.date BETWEEN s.first_date AND s.last_date
GROUP BY 1, 2, 3, 4
"""

ACTIVE_EVENTS_PER_DAY_SQL = CLEAN_CTE + """,
days AS (SELECT CAST(unnest(generate_series(min(date), max(last_date), INTERVAL 1 DAY)) AS DATE) AS day FROM recent)
SELECT d.day AS date, count(r.date) AS n_active, count(CASE WHEN r.date = d.day THEN 1 END) AS n_begun
FROM days d LEFT JOIN recent r ON d.day BETWEEN r.date AND r.last_date GROUP BY d.day
"""

COMPOUND_HAZARDS_SQL = CLEAN_CTE + """,
seen AS (SELECT DISTINCT state, date, event_type FROM recent),
per_type AS (SELECT event_type, count(*) AS n FROM seen GROUP BY event_type)
SELECT p.type_a, p.type_b, p.n_days, a.n AS days_a, b.n AS days_b,
       CAST(p.n_days * (SELECT count(*) FROM (SELECT DISTINCT state, date FROM seen)) AS DOUBLE) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM (SELECT x.event_type AS type_a, y.event_type AS type_b, count(*) AS n_days
      FROM seen x JOIN seen y ON x.state = y.state AND x.date = y.date AND x.event_type < y.event_type GROUP BY 1, 2) p
JOIN per_type a ON a.event_type = p.type_a JOIN per_type b ON b.event_type = p.type_b
"""

RANKING_HISTORY_SQL = CLEAN_CTE + """,
years AS (SELECT DISTINCT CAST(year(loaded_at AT TIME ZONE 'UTC') AS INTEGER) AS as_of_year FROM storm_events),
known AS (SELECT y.as_of_year, r.* FROM years y JOIN recent r ON year(r.loaded_at AT TIME ZONE 'UTC') <= y.as_of_year),
sums AS (
  SELECT as_of_year, event_type, unnest(['fatalities', 'injuries', 'prop_dmg', 'crop_dmg']) AS measure, unnest([
    CASE WHEN count(fatalities) = count(*) THEN CAST(sum(fatalities) AS DOUBLE) / 1000.0 END,
    CASE WHEN count(injuries) = count(*) THEN CAST(sum(injuries) AS DOUBLE) / 1000.0 END,
    CASE WHEN count(prop_dmg) = count(*) THEN CAST(sum(prop_dmg) AS DOUBLE) / 1000000000.0 END,
    CASE WHEN count(crop_dmg) = count(*) THEN CAST(sum(crop_dmg) AS DOUBLE) / 1000000000.0 END]) AS total
  FROM known GROUP BY as_of_year, event_type
)
SELECT as_of_year, measure, rank, event_type, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of_year, measure ORDER BY total DESC NULLS LAST, event_type) AS INTEGER) AS rank FROM sums)
WHERE rank <= 7
"""

TOP_CASUALTIES_SQL = CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY fatalities + injuries DESC NULLS LAST, event_type) AS INTEGER) AS rank, event_type,
       CAST(fatalities + injuries AS DOUBLE) / 1000.0 AS total_casualties,
       CAST(row_number() OVER (ORDER BY fatalities DESC NULLS LAST, event_type) AS INTEGER) AS fatalities_rank,
       CAST(row_number() OVER (ORDER BY injuries DESC NULLS LAST, event_type) AS INTEGER) AS injuries_rank
FROM totals QUALIFY rank <= 7
"""

MEASURED_CUTOFF_RANKINGS_SQL = CLEAN_CTE + """,
first AS (SELECT min(year) AS first_year FROM types_per_year WHERE n_types > 3),
kept AS (SELECT * FROM clean, first WHERE year(date) >= first_year),
sums AS (
  SELECT first_year, event_type, unnest(['fatalities', 'injuries', 'prop_dmg', 'crop_dmg']) AS measure, unnest([
    CASE WHEN count(fatalities) = count(*) THEN CAST(sum(fatalities) AS DOUBLE) / 1000.0 END,
    CASE WHEN count(injuries) = count(*) THEN CAST(sum(injuries) AS DOUBLE) / 1000.0 END,
    CASE WHEN count(prop_dmg) = count(*) THEN CAST(sum(prop_dmg) AS DOUBLE) / 1000000000.0 END,
    CASE WHEN count(crop_dmg) = count(*) THEN CAST(sum(crop_dmg) AS DOUBLE) / 1000000000.0 END]) AS total
  FROM kept GROUP BY first_year, event_type
)
SELECT first_year, measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY total DESC NULLS LAST, event_type) AS INTEGER) AS rank,
       event_type, total
FROM sums QUALIFY rank <= 7
"""

_DIGIT_TOTALS = """
  SELECT '{m}' AS measure, event_type, CASE WHEN count({m}) = count(*) THEN CAST(sum({m}) AS DOUBLE) / 1000000000.0 END AS total,
         CASE WHEN count({m}) = count(*) THEN CAST(sum({m} + CASE WHEN regexp_full_match({c}, '[0-9]') THEN CAST({c} AS INTEGER) ELSE 0 END)
              AS DOUBLE) / 1000000000.0 END AS digit_total
  FROM recent GROUP BY event_type
"""

DIGIT_CODE_SENSITIVITY_SQL = CLEAN_CTE + f""",
sums AS ({_DIGIT_TOTALS.format(m="prop_dmg", c="prop_code")} UNION ALL {_DIGIT_TOTALS.format(m="crop_dmg", c="crop_code")})
SELECT measure, event_type, CAST(row_number() OVER (PARTITION BY measure ORDER BY total DESC NULLS LAST, event_type) AS INTEGER) AS rank,
       CAST(row_number() OVER (PARTITION BY measure ORDER BY digit_total DESC NULLS LAST, event_type) AS INTEGER) AS digit_rank,
       total, digit_total
FROM sums QUALIFY rank <= 7 OR digit_rank <= 7
"""

DAMAGE_CUBE_SQL = CLEAN_CTE + """
SELECT state, CAST(year(date) AS INTEGER) AS year, event_type, count(*) AS n_events,
       CAST(coalesce(sum(prop_dmg), 0) AS DOUBLE) AS prop_dmg, CAST(coalesce(sum(crop_dmg), 0) AS DOUBLE) AS crop_dmg
FROM recent GROUP BY CUBE (state, CAST(year(date) AS INTEGER), event_type) HAVING count(*) > 0
"""


def statements() -> dict[str, str]:
    """Job name to statement, for every job that has one."""
    return reference_sql.statements(globals())
