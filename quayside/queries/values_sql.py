"""DuckDB SQL equivalents of the queries in `values`."""

from quayside.queries.records_sql import VALUED_RECORDS

TOP_RECORDS_PER_ORIGIN = f"""
WITH {VALUED_RECORDS}
SELECT countryorigin_iso3,
    row_number() OVER (PARTITION BY countryorigin_iso3 ORDER BY value DESC NULLS LAST, record_id) - 1 AS sort_pos,
    record_id, hscode, goodsdescription, value AS dutiablevaluephp
FROM valued WHERE countryorigin_iso3 IS NOT NULL QUALIFY sort_pos < 5"""

VALUE_RANK_IN_ORIGIN = f"""
WITH {VALUED_RECORDS}
SELECT record_id, countryorigin_iso3, dutiablevaluephp,
    rank() OVER (origin ORDER BY value DESC) AS value_rank,
    cume_dist() OVER (origin ORDER BY value) AS share_at_or_below,
    value / nullif(avg(value) OVER origin, 0) AS ratio_to_mean
FROM valued WHERE countryorigin_iso3 IS NOT NULL AND value IS NOT NULL
WINDOW origin AS (PARTITION BY countryorigin_iso3)"""

VALUE_CONCENTRATION = f"""
WITH {VALUED_RECORDS}
SELECT record_id, row_number() OVER down - 1 AS sort_pos, dutiablevaluephp, sum(value) OVER down AS running_value,
    sum(value) OVER down / sum(value) OVER () AS running_share
FROM valued WHERE isfinite(value) AND value > 0
WINDOW down AS (ORDER BY value DESC, record_id)"""

ORIGIN_VALUE_QUANTILES = f"""
WITH {VALUED_RECORDS}
SELECT countryorigin_iso3, n AS n_values, sorted[1] AS min_value, sorted[(25 * n + 99) // 100] AS p25,
    sorted[(50 * n + 99) // 100] AS p50, sorted[(75 * n + 99) // 100] AS p75, sorted[(99 * n + 99) // 100] AS p99,
    sorted[n] AS max_value
FROM (
    SELECT countryorigin_iso3, count(value) AS n, list(value ORDER BY value NULLS LAST) AS sorted
    FROM valued WHERE countryorigin_iso3 IS NOT NULL GROUP BY ALL)"""

ORIGIN_VALUE_OUTLIERS = f"""
WITH {VALUED_RECORDS},
positive AS (SELECT * FROM valued WHERE isfinite(value) AND value > 0),
medians AS (
    SELECT countryorigin_iso3, list(value ORDER BY value)[(count(*) + 1) // 2] AS origin_median
    FROM positive GROUP BY countryorigin_iso3)
SELECT record_id, countryorigin_iso3, dutiablevaluephp, origin_median, if(value > origin_median, 'high', 'low') AS side
FROM positive JOIN medians USING (countryorigin_iso3)
WHERE value > 100 * origin_median OR value * 100 < origin_median"""
