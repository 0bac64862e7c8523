"""Run log format. A run executes the three tasks sequentially, then in parallel, and logs each task's duration."""

from collections.abc import Mapping, Sequence

PHASES = ("sequential", "parallel")

# Task labels used in the timing table, in log order.
TASKS = ("Filter Data", "Aggregate Data", "Sort Data")

# Log line templates. {phase} is the capitalized phase name, and {} is a duration in seconds with four decimals.
BANNER = "=== {phase} Processing ==="
READ_MESSAGE = "DataFrame created in {} seconds."
DURATION_MESSAGE = "> Task done in {} seconds."
PHASE_TOTAL_MESSAGE = "{phase} Processing Time Total: {} seconds."
RUN_TOTAL_MESSAGE = "{} seconds in total."

# Patterns for parsing the lines above, worker messages and the rows of a printed table of means.
PARALLEL_MARKER = "=== Parallel"
READ_PATTERN = "DataFrame created in ([0-9.]+) seconds"
DURATION_PATTERN = "Task done in ([0-9.]+) seconds"
PHASE_TOTAL_PATTERN = "{phase} Processing Time Total: ([0-9.]+) seconds"
WORKER_PATTERN = "Processor ([0-9]+) has done Task {task_no}"
MEAN_ROW_PATTERN = r"[0-9]+ +([A-Z]{3}) +(NaN|-?[0-9]+\.[0-9]+(?:e[+-][0-9]+)?)"


def render_log(
    read_seconds: float, durations: Mapping[str, Sequence[float]], total_seconds: float
) -> str:
    """Render a run's log. `durations` maps each phase to its task durations in seconds."""
    lines = [READ_MESSAGE.format(f"{read_seconds:.4f}")]
    for phase in PHASES:
        lines.append(BANNER.format(phase=phase.capitalize()))
        lines.extend(
            DURATION_MESSAGE.format(f"{seconds:.4f}") for seconds in durations[phase]
        )
        lines.append(
            PHASE_TOTAL_MESSAGE.format(
                f"{sum(durations[phase]):.4f}", phase=phase.capitalize()
            )
        )
    return "\n".join([*lines, RUN_TOTAL_MESSAGE.format(f"{total_seconds:.4f}")])
