"""DuckDB SQL that computes the final output tables of the queries in `streams`."""

from quayside.queries.deliveries_sql import VALID_RECORDS
from quayside.queries.logs_sql import RUN_LOG_ASSEMBLE, TIMING_ROWS, TIMINGS_FROM_SOURCE
from quayside.queries.records_sql import VALUE_OR_NULL, TOP_K, VALUED_RECORDS

STREAM_CUSTOMS_CSV_LOAD = f"""
WITH {VALID_RECORDS}
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY row_id) - 1 AS record_no, hscode, goodsdescription,
    countryorigin_iso3, dutiablevaluephp
FROM kept"""

STREAM_ORIGIN_FILTER = "SELECT * FROM customs_records WHERE countryorigin_iso3 = 'CHN'"

STREAM_ORIGIN_MEAN = f"""
WITH {VALUED_RECORDS}
SELECT countryorigin_iso3, count(*) AS n_records, count(value) AS n_values, avg(value) AS mean_value
FROM valued WHERE countryorigin_iso3 IS NOT NULL GROUP BY ALL"""

STREAM_TOP_VALUES = f"""
SELECT sort_pos, record_id, countryorigin_iso3, goodsdescription, {VALUE_OR_NULL} AS dutiablevaluephp
FROM ({TOP_K})"""

STREAM_ORIGIN_DAILY = f"""
WITH {VALUED_RECORDS}
SELECT lodged_at::date AS lodged_on, countryorigin_iso3, count(*) AS n_records, coalesce(sum(value), 0) AS total_value,
    avg(value) AS mean_value, max(value) AS max_value
FROM valued WHERE countryorigin_iso3 IS NOT NULL AND lodged_at IS NOT NULL GROUP BY ALL"""

STREAM_TIMING_REPORT = (
    f"WITH source AS ({RUN_LOG_ASSEMBLE}), {TIMINGS_FROM_SOURCE} {TIMING_ROWS}"
)

STREAM_RUN_PROGRESS = """
SELECT run_id, count(DISTINCT checkpoint_id) AS n_checkpoints,
    count(DISTINCT process_rank) FILTER (process_rank > 0)::int AS n_workers_seen,
    count(DISTINCT process_rank) FILTER (process_rank > 0 AND label = 'sort')::int AS n_workers_done,
    bool_or(process_rank = 0 AND label = 'end') AS finished,
    last(label ORDER BY clock_at, checkpoint_id) FILTER (master_micros IS NOT NULL) AS last_label,
    (max(master_micros) - min(master_micros)) / 1e6 AS elapsed_seconds
FROM (SELECT *, if(process_rank = 0, epoch_us(clock_at), NULL) AS master_micros FROM run_checkpoints)
GROUP BY run_id"""
