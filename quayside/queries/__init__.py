"""Named queries. Each takes a session and `sf_dir`, a folder of the tables in `quayside.sources.tables`.

Queries that run a job or a stream put its output in a new scratch folder and return what it wrote.

Beside each module lies one named ``*_sql``. It states the module's queries in DuckDB SQL, as plainly as
possible and with no thought for scale, and the tests hold the queries to it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import (
    chunks,
    deliveries,
    logs,
    origins,
    records,
    runs,
    streams,
    values,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (deliveries, records, chunks, origins, values, logs, runs, streams)


def catalog() -> dict[str, Query]:
    """Every query by its name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
