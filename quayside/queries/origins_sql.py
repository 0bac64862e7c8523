"""DuckDB SQL equivalents of the queries in `origins`."""

from quayside.queries.records_sql import (
    CUSTOMS_AMENDMENT_MERGE,
    VALUE_OR_NULL,
    VALUED_RECORDS,
)

NORMALIZED_ORIGIN = r"""translate(regexp_replace(countryorigin_iso3, '^[ \t\r\n\xA0]+|[ \t\r\n\xA0]+$', '', 'g'),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""

GROUP_MEAN = f"""
WITH {VALUED_RECORDS}
SELECT row_number() OVER (ORDER BY countryorigin_iso3) - 1 AS origin_pos, countryorigin_iso3,
    avg(value) AS mean_value
FROM valued WHERE countryorigin_iso3 IS NOT NULL GROUP BY countryorigin_iso3"""

ORIGIN_CLEANED_MEAN = f"""
WITH last_versions AS (
    SELECT * FROM ({CUSTOMS_AMENDMENT_MERGE})
    QUALIFY entry_id IS NULL OR item_no IS NULL OR record_id = max(record_id) OVER (PARTITION BY entry_id, item_no)),
cleaned AS (
    SELECT {NORMALIZED_ORIGIN} AS iso3, avg({VALUE_OR_NULL}) AS cleaned_mean
    FROM last_versions GROUP BY ALL)
SELECT iso3 AS countryorigin_iso3, mean_value AS reported_mean, cleaned_mean,
    cleaned_mean / nullif(mean_value, 0) AS ratio
FROM cleaned JOIN origin_codes USING (iso3) LEFT JOIN ({GROUP_MEAN}) ON countryorigin_iso3 = iso3"""

LOG_VALUES = """
logs AS MATERIALIZED (
    SELECT countryorigin_iso3, hscode, dutiablevaluephp AS value, ln(dutiablevaluephp) AS y FROM customs_records
    WHERE countryorigin_iso3 IS NOT NULL AND isfinite(dutiablevaluephp) AND dutiablevaluephp > 0)"""

ORIGIN_CLIPPED_MEAN = f"""
WITH RECURSIVE {LOG_VALUES},
passes AS (
    SELECT countryorigin_iso3, 0 AS n_rounds, list(value) AS kept FROM logs GROUP BY countryorigin_iso3
    UNION ALL
    SELECT countryorigin_iso3, n_rounds + 1, survivors
    FROM (
        SELECT *, [v FOR v IN kept IF abs(ln(v) - center) <= 3 * deviation] AS survivors
        FROM (
            SELECT *, list_avg([ln(v) FOR v IN kept]) AS center, list_stddev_samp([ln(v) FOR v IN kept]) AS deviation
            FROM passes WHERE list_min(kept) < list_max(kept)))
    WHERE len(survivors) < len(kept))
SELECT countryorigin_iso3, max(len(kept)) AS n_values, min(len(kept)) AS n_kept, max(n_rounds) AS n_rounds,
    max_by(list_avg(kept), n_rounds) AS clipped_mean
FROM passes GROUP BY countryorigin_iso3"""

BACKFITTING_SWEEP = """
levels{sweep} AS MATERIALIZED (
    SELECT countryorigin_iso3, avg(y - effect) AS level FROM logs JOIN effects{before} USING (hscode) GROUP BY ALL),
effects{sweep} AS MATERIALIZED (
    SELECT hscode, avg(y - level) AS effect FROM logs JOIN levels{sweep} USING (countryorigin_iso3) GROUP BY ALL)"""

ORIGIN_GOODS_ADJUSTED_LEVEL = f"""
WITH {LOG_VALUES},
effects0 AS (SELECT DISTINCT hscode, 0 AS effect FROM logs),
{",".join(BACKFITTING_SWEEP.format(sweep=sweep + 1, before=sweep) for sweep in range(10))}
SELECT countryorigin_iso3, count(*) AS n_values, exp(avg(y)) AS raw_level, exp(level) AS adjusted_level
FROM logs JOIN levels10 USING (countryorigin_iso3) WHERE hscode IS NOT NULL GROUP BY countryorigin_iso3, level"""

ORIGIN_MONTH_TREND = f"""
WITH {VALUED_RECORDS},
months AS (
    SELECT countryorigin_iso3, date_trunc('month', lodged_at)::date AS month_start, count(*) AS n_records,
        avg(value) AS mean_value, sum(value) AS total, count(value) AS n_values
    FROM valued WHERE countryorigin_iso3 IS NOT NULL AND lodged_at IS NOT NULL GROUP BY ALL)
SELECT m.countryorigin_iso3, m.month_start, m.n_records, m.mean_value,
    sum(m.total) OVER so_far / nullif(sum(m.n_values) OVER so_far, 0) AS running_mean,
    m.mean_value / nullif(p.mean_value, 0) AS ratio_to_previous
FROM months m
LEFT JOIN months p ON p.countryorigin_iso3 = m.countryorigin_iso3 AND p.month_start + INTERVAL 1 MONTH = m.month_start
WINDOW so_far AS (PARTITION BY m.countryorigin_iso3 ORDER BY m.month_start)"""

ORIGIN_MEAN_REFRESH = f"""
WITH usable AS (
    SELECT *, date_trunc('month', amended_at)::date AS amended_in
    FROM customs_amendments WHERE change_kind IN ('upsert', 'delete')),
months AS (SELECT DISTINCT amended_in AS month_start FROM usable),
latest AS (
    SELECT * FROM months JOIN usable ON amended_in <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, record_id ORDER BY amended_at DESC, amendment_id DESC) = 1),
standing AS (
    SELECT month_start, countryorigin_iso3, dutiablevaluephp
    FROM (SELECT *, unnest((SELECT list(month_start) FROM months)) AS month_start FROM customs_records)
    ANTI JOIN latest USING (month_start, record_id)
    UNION ALL
    SELECT month_start, countryorigin_iso3, dutiablevaluephp FROM latest WHERE change_kind = 'upsert')
SELECT month_start, countryorigin_iso3, count(*) AS n_records, count({VALUE_OR_NULL}) AS n_values,
    avg({VALUE_OR_NULL}) AS mean_value
FROM standing WHERE countryorigin_iso3 IS NOT NULL GROUP BY ALL"""

ORIGIN_TOTALS_ROLLUP = f"""
WITH {VALUED_RECORDS},
zoned AS (
    SELECT valued.*, coalesce(trade_zone, 'UNLISTED') AS zone
    FROM valued LEFT JOIN origin_codes ON iso3 = countryorigin_iso3)
SELECT CASE grouping(zone, countryorigin_iso3) WHEN 0 THEN 'origin' WHEN 1 THEN 'zone' ELSE 'total' END AS level,
    coalesce(zone, 'TOTAL') AS trade_zone, countryorigin_iso3, count(*) AS n_records,
    coalesce(sum(value), 0) AS total_value, coalesce(sum(if(isnan(dutiestaxes), NULL, dutiestaxes)), 0) AS total_duties,
    avg(value) AS mean_value
FROM zoned GROUP BY ROLLUP (zone, countryorigin_iso3)"""

ORIGIN_GOODS_RANKING = f"""
WITH {VALUED_RECORDS}
SELECT row_number() OVER (ORDER BY round(total_value, 2) DESC, hscode) - 1 AS sort_pos, *
FROM (
    SELECT hscode, count(*) AS n_records, coalesce(sum(value), 0) AS total_value, avg(value) AS mean_value
    FROM valued WHERE countryorigin_iso3 = 'CHN' AND hscode IS NOT NULL GROUP BY hscode)"""

ORIGIN_CODE_AUDIT = f"""
WITH {VALUED_RECORDS},
spellings AS (
    SELECT countryorigin_iso3, count(*) AS n_records, coalesce(sum(value), 0) AS total_value,
        {NORMALIZED_ORIGIN} AS cleaned
    FROM valued GROUP BY countryorigin_iso3)
SELECT countryorigin_iso3, status,
    CASE status WHEN 'listed' THEN countryorigin_iso3 WHEN 'fixable' THEN cleaned END AS iso3, n_records, total_value
FROM (
    SELECT *, CASE WHEN countryorigin_iso3 IN (SELECT iso3 FROM origin_codes) THEN 'listed'
        WHEN coalesce(cleaned, '') = '' THEN 'missing'
        WHEN cleaned IN (SELECT iso3 FROM origin_codes) THEN 'fixable' ELSE 'unknown' END AS status
    FROM spellings)"""
