"""DuckDB SQL equivalents of the queries in `runs`."""

from quayside.queries.logs_sql import TIMINGS, TIMINGS_FROM_SOURCE

INTERVALS = """
readings AS (SELECT DISTINCT * FROM run_checkpoints),
intervals AS (
    SELECT *, lag(label) OVER process AS previous_label,
        epoch_us(clock_at) - epoch_us(lag(clock_at) OVER process) AS micros
    FROM readings WHERE clock_at IS NOT NULL
    WINDOW process AS (PARTITION BY run_id, process_rank ORDER BY clock_at, checkpoint_id))"""

CHECKPOINT_ELAPSED = f"""
WITH {INTERVALS}
SELECT checkpoint_id, run_id, process_rank, previous_label, label, micros / 1e6 AS elapsed_seconds
FROM intervals WHERE micros IS NOT NULL"""

FORMAT_FIXED = f"""
WITH {INTERVALS}
SELECT checkpoint_id, readings.run_id,
    printf('> Task done in %d.%04d seconds.', (micros + 50) // 1000000, (micros + 50) // 100 % 10000) AS message
FROM readings LEFT JOIN intervals USING (checkpoint_id)"""

WORKER_STRAGGLERS = """
SELECT run_id, count(*)::int AS n_workers, first(process_rank ORDER BY micros DESC, process_rank) AS slowest_rank,
    max(micros) / 1e6 AS max_seconds, avg(micros) / 1e6 AS mean_seconds,
    max(micros) / nullif(avg(micros), 0) AS imbalance
FROM (
    SELECT run_id, process_rank, epoch_us(max(clock_at)) - epoch_us(min(clock_at)) AS micros
    FROM run_checkpoints WHERE process_rank > 0 AND clock_at IS NOT NULL
    GROUP BY run_id, process_rank HAVING count(DISTINCT checkpoint_id) >= 2)
GROUP BY run_id"""

SCATTER_CORRECTED_TIMINGS = """
WITH clocks AS (
    SELECT run_id, map(list(label), list(micros)) AS t
    FROM (SELECT run_id, label, min(epoch_us(clock_at)) AS micros FROM run_checkpoints WHERE process_rank = 0
        GROUP BY ALL)
    GROUP BY run_id),
stages AS (
    SELECT run_id, [if(micros >= 0, micros / 1e6, NULL) FOR micros IN
        [t['seq_sort'] - t['seq_read'], t['par_scatter'] - t['par_read'], t['par_sort'] - t['par_scatter']]] AS s
    FROM clocks)
SELECT run_id, s[1] AS sequential_seconds, s[2] AS scatter_seconds, s[3] AS parallel_seconds,
    s[1] / nullif(s[2] + s[3], 0) AS speedup
FROM stages"""

GATHER_MERGE_BREAKDOWN = """
WITH latest AS (
    SELECT run_id, process_rank, label, max(epoch_us(clock_at)) AS t FROM run_checkpoints WHERE clock_at IS NOT NULL
    GROUP BY ALL),
tasks (task, begins, ends, hand_over) AS (VALUES
    ('Filter Data', 'par_scatter', 'par_filter', 'filter'),
    ('Aggregate Data', 'par_filter', 'par_aggregate', 'aggregate'),
    ('Sort Data', 'par_aggregate', 'par_sort', 'sort')),
spans AS (
    SELECT r.run_id, task, n_processes - 1 AS n_workers, e.t - b.t AS total,
        first(w.process_rank ORDER BY w.t DESC, w.process_rank) AS last_rank,
        least(greatest(max(w.t) - b.t, 0), e.t - b.t) AS gather
    FROM job_runs r, tasks, latest b, latest e, latest w
    WHERE b.run_id = r.run_id AND b.process_rank = 0 AND b.label = begins
        AND e.run_id = r.run_id AND e.process_rank = 0 AND e.label = ends AND e.t >= b.t
        AND w.run_id = r.run_id AND w.process_rank BETWEEN 1 AND n_processes - 1 AND w.label = hand_over
    GROUP BY r.run_id, task, n_processes, b.t, e.t HAVING count(*) = n_processes - 1)
SELECT run_id, task, n_workers, last_rank, total / 1e6 AS task_seconds, gather / 1e6 AS gather_seconds,
    (total - gather) / 1e6 AS merge_seconds, (total - gather) / nullif(total, 0) AS merge_share
FROM spans"""

RUN_OUTCOME_REPORT = f"""
WITH shipped AS (
    SELECT run_id, string_agg(line_text, chr(10) ORDER BY line_no) AS log
    FROM (SELECT DISTINCT run_id, line_no, line_text FROM run_log_lines) GROUP BY run_id),
source AS (
    SELECT job_runs.*, coalesce(nullif(run_logs.log, ''), shipped.log) AS log
    FROM job_runs LEFT JOIN run_logs USING (run_id) LEFT JOIN shipped USING (run_id)),
{TIMINGS_FROM_SOURCE},
outcomes AS (
    SELECT run_id, n_rows, n_processes - 1 AS n_workers, CASE WHEN status = 'complete' THEN 'timed'
        WHEN exit_code <> 0 THEN 'failed' WHEN log IS NULL THEN 'lost' ELSE 'unreadable' END AS outcome
    FROM checked)
SELECT n_rows, n_workers, count(*) AS n_runs, count(*) FILTER (outcome = 'timed') AS n_timed,
    count(*) FILTER (outcome = 'failed') AS n_failed, count(*) FILTER (outcome = 'lost') AS n_lost,
    count(*) FILTER (outcome = 'unreadable') AS n_unreadable,
    coalesce(sum(s), 0)::double AS sequential_seconds, coalesce(sum(p), 0)::double AS parallel_seconds
FROM outcomes LEFT JOIN (SELECT * FROM timings WHERE task = 'TOTAL') USING (run_id) GROUP BY n_rows, n_workers"""

RUN_SPEEDUP = f"""
WITH {TIMINGS}
SELECT run_id, task, n_processes - 1 AS n_workers, s::double / nullif(p, 0) AS speedup,
    speedup / if(n_workers >= 1, n_workers, NULL) AS efficiency,
    CASE WHEN p < s THEN 'parallel' WHEN s < p THEN 'sequential' ELSE 'tie' END AS faster
FROM timings LEFT JOIN job_runs USING (run_id)"""

SCALING_SUMMARY = f"""
WITH {TIMINGS}
SELECT n_rows, n_processes - 1 AS n_workers, task, count(*) AS n_runs, median(s)::double AS sequential_median,
    median(p)::double AS parallel_median, sequential_median / nullif(parallel_median, 0) AS speedup
FROM timings JOIN job_runs USING (run_id) WHERE n_rows IS NOT NULL GROUP BY n_rows, n_processes, task"""

BEST_WORKER_COUNT = f"""
WITH {TIMINGS},
used AS (SELECT * FROM timings JOIN job_runs USING (run_id) WHERE n_rows IS NOT NULL AND n_processes > 1),
per_count AS (SELECT n_rows, task, n_processes, count(*) AS n_runs, median(p) AS p FROM used GROUP BY ALL),
overall AS (SELECT n_rows, task, median(s) AS s FROM used GROUP BY ALL)
SELECT n_rows, task, n_processes - 1 AS best_workers, n_runs, p::double AS parallel_median,
    s::double AS sequential_median, p < s AS pays_off
FROM per_count JOIN overall USING (n_rows, task)
QUALIFY row_number() OVER (PARTITION BY n_rows, task ORDER BY p, n_processes) = 1"""

RUN_SLOWDOWN_ALERTS = f"""
WITH {TIMINGS}
SELECT run_id, p::double AS parallel_seconds, n_previous, baseline::double AS baseline_seconds,
    coalesce(2 * p > 3 * baseline, false) AS slow
FROM (
    SELECT run_id, p, count(*) OVER history::int AS n_previous,
        if(n_previous >= 3, median(p) OVER history, NULL) AS baseline
    FROM timings JOIN job_runs USING (run_id) WHERE task = 'TOTAL' AND n_rows IS NOT NULL
    WINDOW history AS (
        PARTITION BY n_rows, n_processes ORDER BY started_at, run_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))"""
