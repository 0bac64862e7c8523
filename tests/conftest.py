import os
from pathlib import Path

import pytest

from quayside.session import build_session
from quayside.settings import (
    BROADCAST_MAX_BYTES,
    CSV_SPLIT_BYTES,
    TASK_MAX_ROWS,
    configured,
)
from tests.awkward_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(), n_parts=3
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_rows(), [])
    )


@pytest.fixture
def tiny_limits(spark):
    """Lower the limits so small inputs exercise large-scale code paths: split groups, file splits and shuffle joins."""
    limits = {
        TASK_MAX_ROWS.key: 7,
        BROADCAST_MAX_BYTES.key: -1,
        CSV_SPLIT_BYTES.key: 200,
        # Make Spark reject whole-file reads above this size, simulating its default 2 GB limit.
        "spark.sql.sources.binaryFile.maxLength": 200,
    }
    with configured(spark, limits):
        yield


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def any_limits(request):
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")
