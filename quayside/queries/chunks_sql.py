"""DuckDB SQL reference implementations of the `chunks` queries."""

from quayside.queries.records_sql import VALUED_RECORDS

CHUNKED_RECORDS = f"""{VALUED_RECORDS},
placed AS (SELECT row_number() OVER (ORDER BY record_id) - 1 AS row_id, *, count(*) OVER () AS n FROM valued),
chunked AS (SELECT *, coalesce(least(row_id // nullif(n // 4, 0) + 1, 4), 4)::int AS chunk_id FROM placed)"""

CHUNK_ASSIGN = f"WITH {CHUNKED_RECORDS} SELECT record_id, row_id, chunk_id FROM chunked"

ROW_SLICE = f"""
WITH {CHUNKED_RECORDS}
SELECT * EXCLUDE (value, n) FROM placed WHERE row_id >= n // 4 AND row_id < 2 * (n // 4)"""

CHUNK_GROUP_MEAN = f"""
WITH {CHUNKED_RECORDS}
SELECT chunk_id, countryorigin_iso3, count(value) AS n_values, avg(value) AS mean_value
FROM chunked WHERE countryorigin_iso3 IS NOT NULL GROUP BY ALL"""

MEAN_OF_CHUNK_MEANS = f"""
SELECT countryorigin_iso3, count(mean_value)::int AS n_chunks, avg(mean_value) AS mean_of_means
FROM ({CHUNK_GROUP_MEAN}) GROUP BY ALL"""

SORT_WITHIN_CHUNKS = f"""
WITH {CHUNKED_RECORDS}
SELECT record_id, chunk_id,
    row_number() OVER (PARTITION BY chunk_id ORDER BY value DESC NULLS LAST, record_id) - 1 AS chunk_pos,
    countryorigin_iso3, value AS dutiablevaluephp
FROM chunked"""

CHUNK_PROFILE = f"""
WITH {CHUNKED_RECORDS}
SELECT chunk_id, min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*) AS n_records,
    count(*) FILTER (countryorigin_iso3 = 'CHN') AS n_matches, count(DISTINCT countryorigin_iso3) AS n_origins,
    min(value) AS min_value, max(value) AS max_value, coalesce(sum(value), 0) AS total_value
FROM chunked GROUP BY chunk_id"""

CHUNK_MEAN_BIAS = f"""
WITH {CHUNKED_RECORDS},
chunk_means AS (
    SELECT k, coalesce(least(row_id // nullif(n // k, 0) + 1, k), k), countryorigin_iso3, avg(value) AS mean
    FROM (SELECT *, unnest([1, 2, 4, 8, 16, 64]) AS k FROM placed) GROUP BY ALL),
true_means AS (SELECT countryorigin_iso3, avg(value) AS true_mean FROM valued GROUP BY ALL)
SELECT k AS n_chunks, countryorigin_iso3, true_mean, avg(mean) AS mean_of_means,
    avg(mean) / nullif(true_mean, 0) AS ratio
FROM chunk_means JOIN true_means USING (countryorigin_iso3) GROUP BY k, countryorigin_iso3, true_mean"""

FIRST_N_MEAN_BIAS = f"""
WITH {CHUNKED_RECORDS}
SELECT n_limit, countryorigin_iso3,
    count(value) FILTER (row_id < n_limit) AS n_first, avg(value) FILTER (row_id < n_limit) AS mean_first,
    count(value) AS n_all, avg(value) AS mean_all, mean_first / nullif(mean_all, 0) AS ratio
FROM (SELECT *, unnest([100000, 1000]::bigint[]) AS n_limit FROM placed)
WHERE countryorigin_iso3 IS NOT NULL GROUP BY n_limit, countryorigin_iso3"""
