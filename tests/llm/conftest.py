import pytest

from quayside.llm.html_extraction import SHARD_TOKENS
from quayside.llm.lm_scoring import COMMON_WORDS, TRIE_TOKENS
from quayside.llm.tiles import TILE_ROWS
from quayside.settings import BROADCAST_MAX_BYTES, TASK_MAX_ROWS, configured

# Make small inputs exercise large-scale code paths: tiling, sharding, salted joins and groups that span Arrow batches.
LARGE_SCALE_CONFIG = {
    TILE_ROWS.key: 8,
    SHARD_TOKENS.key: 12,
    TRIE_TOKENS.key: 300,
    COMMON_WORDS.key: 6,
    TASK_MAX_ROWS.key: 7,
    BROADCAST_MAX_BYTES.key: -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 13,
}


@pytest.fixture(params=[{}, LARGE_SCALE_CONFIG], ids=["small", "as_if_huge"])
def any_scale(request, spark):
    with configured(spark, request.param):
        yield
