"""DuckDB SQL equivalents of the queries in `logs`."""

# Expects a table or CTE of logs named `source`.
TIMINGS_FROM_SOURCE = r"""
sections AS (
    SELECT *, if(cut > 0, log[:cut - 1], log) AS sequential_text, if(cut = 0, '', log[cut:]) AS parallel_text
    FROM (SELECT *, strpos(log, '=== Parallel') AS cut FROM source)),
durations AS (
    SELECT *, regexp_extract_all(sequential_text, 'Task done in ([0-9.]+) seconds', 1) AS s,
        regexp_extract_all(parallel_text, 'Task done in ([0-9.]+) seconds', 1) AS p
    FROM sections),
checked AS MATERIALIZED (
    SELECT *, CASE WHEN coalesce(log, '') = '' THEN 'no_log' WHEN cut = 0 THEN 'no_marker'
        WHEN len(s) <> 3 OR len(p) <> 3 THEN 'wrong_count'
        WHEN NOT list_bool_and([regexp_full_match(c, '[0-9]+\.?[0-9]*|\.[0-9]+') FOR c IN s || p]) THEN 'bad_number'
        ELSE 'complete' END AS status
    FROM durations),
complete AS MATERIALIZED (
    SELECT * REPLACE (s::decimal(28, 12)[] AS s, p::decimal(28, 12)[] AS p) FROM checked WHERE status = 'complete'),
timings AS (
    SELECT run_id, unnest([0, 1, 2, 3]) AS task_pos,
        unnest(['Filter Data', 'Aggregate Data', 'Sort Data', 'TOTAL']) AS task,
        unnest(s || [s[1] + s[2] + s[3]]) AS s, unnest(p || [p[1] + p[2] + p[3]]) AS p
    FROM complete)"""

TIMINGS = f"source AS (SELECT * FROM run_logs), {TIMINGS_FROM_SOURCE}"

TIMING_ROWS = """
SELECT run_id, task_pos, task, s::double AS sequential_seconds, p::double AS parallel_seconds FROM timings"""

RUN_TIMING_REPORT = f"WITH {TIMINGS} {TIMING_ROWS}"

TIMING_TABLE = f"{RUN_TIMING_REPORT} WHERE task <> 'TOTAL'"

TOTAL_ROW = RUN_TIMING_REPORT

COLUMN_TOTALS = f"""
WITH {TIMINGS}
SELECT task_pos, task, count(run_id) AS n_runs, coalesce(sum(s), 0)::double AS sequential_seconds,
    coalesce(sum(p), 0)::double AS parallel_seconds
FROM (VALUES (0, 'Filter Data'), (1, 'Aggregate Data'), (2, 'Sort Data'), (3, 'TOTAL')) tasks (task_pos, task)
LEFT JOIN timings USING (task_pos, task) GROUP BY task_pos, task"""

SPLIT_AT_MARKER = (
    f"WITH {TIMINGS} SELECT run_id, sequential_text, parallel_text FROM sections"
)

EXTRACT_NUMBERS = """
SELECT *, try_cast(capture AS double) AS seconds
FROM (
    SELECT run_id, generate_subscripts(found, 1)::int - 1 AS match_pos, unnest(found) AS capture
    FROM (SELECT run_id, regexp_extract_all(log, 'Task done in ([0-9.]+) seconds', 1) AS found FROM run_logs))"""

RUN_LOG_VALIDATION = rf"""
WITH {TIMINGS}
SELECT run_id, status, coalesce(len(s), 0)::int AS n_sequential, coalesce(len(p), 0)::int AS n_parallel, exit_code,
    list_last([trim(line, e' \t\r') FOR line IN string_split(stderr, e'\n') IF trim(line, e' \t\r') <> ''])
        AS error_line
FROM checked LEFT JOIN job_runs USING (run_id)"""

RUN_LOG_ASSEMBLE = """
SELECT run_id, string_agg(line_text, chr(10) ORDER BY line_no) AS log, count(*) AS n_lines,
    greatest(max(line_no)::bigint + 1, 0) - count(*) FILTER (line_no >= 0) AS n_lost
FROM (SELECT DISTINCT run_id, line_no, line_text FROM run_log_lines) GROUP BY run_id"""

PRINTED_TOTAL_CHECK = f"""
WITH {TIMINGS},
phases AS (
    SELECT run_id, 'sequential' AS phase, s[1] + s[2] + s[3] AS summed,
        regexp_extract(log, 'Sequential Processing Time Total: ([0-9.]+) seconds', 1) AS printed
    FROM complete
    UNION ALL
    SELECT run_id, 'parallel', p[1] + p[2] + p[3],
        regexp_extract(log, 'Parallel Processing Time Total: ([0-9.]+) seconds', 1)
    FROM complete)
SELECT run_id, phase, summed::double AS summed_seconds, try_cast(printed AS double) AS printed_seconds,
    abs(try_cast(printed AS decimal(28, 12)) - summed) <= 0.0002 AS agrees
FROM phases"""

PRINTED_MEANS_COMPARE = rf"""
WITH {TIMINGS},
lines AS (
    SELECT run_id, half, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (
        SELECT run_id, unnest([1, 2]) AS half, string_split(unnest([sequential_text, parallel_text]), chr(10)) AS found
        FROM sections WHERE cut > 0)),
printed AS MATERIALIZED (
    SELECT *, regexp_split_to_array(rtrim(line, chr(13)), ' +') AS words
    FROM lines WHERE regexp_full_match(line, '[0-9]+ +[A-Z]{{3}} +(NaN|-?[0-9]+\.[0-9]+(e[+-][0-9]+)?)\r?'))
SELECT run_id, words[2] AS countryorigin_iso3,
    nullif(min_by(words[3], line_no) FILTER (half = 1), 'NaN')::double AS sequential_mean,
    nullif(min_by(words[3], line_no) FILTER (half = 2), 'NaN')::double AS parallel_mean,
    sequential_mean = parallel_mean AS same
FROM printed GROUP BY run_id, words[2]"""

WORKER_PROGRESS = """
WITH runs AS (
    SELECT run_id, log, greatest(n_processes - 1, 0) AS n_workers FROM run_logs JOIN job_runs USING (run_id)),
messages AS (
    SELECT run_id, n_workers,
        string_split(unnest(regexp_extract_all(log, 'Processor [0-9]+ has done Task [123]')), ' ') AS words
    FROM runs),
workers AS (
    SELECT run_id, words[2]::double AS worker, list(DISTINCT words[6]) AS tasks
    FROM messages WHERE worker BETWEEN 1 AND n_workers GROUP BY ALL)
SELECT run_id, n_workers, count(*) FILTER (list_contains(tasks, '1'))::int AS n_filter,
    count(*) FILTER (list_contains(tasks, '2'))::int AS n_aggregate,
    count(*) FILTER (list_contains(tasks, '3'))::int AS n_sort,
    count(*) FILTER (len(tasks) = 3)::int AS n_finished, n_workers > 0 AND n_workers = n_finished AS all_done
FROM runs LEFT JOIN workers USING (run_id) GROUP BY run_id, n_workers"""

READ_CORRECTED_TIMINGS = f"""
WITH {TIMINGS}
SELECT run_id,
    try_cast(regexp_extract(sequential_text, 'DataFrame created in ([0-9.]+) seconds', 1) AS double) AS read_seconds,
    if(read_seconds IS NULL, NULL, greatest(s[1] - 2 * read_seconds, 0)) AS filter_seconds,
    filter_seconds + s[2] + s[3] AS sequential_seconds, (p[1] + p[2] + p[3])::double AS parallel_seconds,
    (s[1] + s[2] + s[3]) / nullif(parallel_seconds, 0) AS reported_speedup,
    sequential_seconds / nullif(parallel_seconds, 0) AS corrected_speedup
FROM complete"""
