"""Test that sketches and samples stay within their stated error bounds of exact, brute-force results."""

import numpy as np
import pandas as pd
import pytest

from quayside.operators.sampling import stratified_sample
from quayside.plans.customs.columns import ORIGIN, RECORD_ID, VALUE
from quayside.plans.customs.origins import estimate_distinct_counts
from quayside.queries import origins, values
from quayside.sources.tables import CUSTOMS_RECORDS
from tests.support import rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request, data_dir):
    return (
        str(data_dir / "sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_tables")
    )


@pytest.fixture
def records(tables):
    return pd.read_parquet(f"{tables}/customs_records.parquet").sort_values(RECORD_ID)


def test_approx_quantiles_are_observed_values_within_rank_error_bound(
    spark, tables, records
):
    estimates = {
        row[ORIGIN]: row
        for row in values.approx_origin_quantiles(spark, tables).collect()
    }
    assert len(estimates) == records[ORIGIN].nunique()
    for origin, group in records.groupby(ORIGIN):
        row, sorted_values = estimates[origin], np.sort(group[VALUE].dropna())
        assert row.n_values == len(sorted_values)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            if len(sorted_values):
                ranks = np.flatnonzero(sorted_values == estimate) + 1
                assert (
                    np.abs(ranks - quantile * len(sorted_values)).min()
                    <= 0.001 * len(sorted_values) + 1
                )
            else:
                assert estimate is None


def test_approx_percentiles_are_within_error_bound_and_monotonic(
    spark, tables, records
):
    result = values.approx_value_percentile(spark, tables).toPandas().sort_values(VALUE)
    sorted_values = np.sort(records[VALUE].dropna())
    assert sorted(result[RECORD_ID]) == list(records.dropna(subset=VALUE)[RECORD_ID])
    n_higher = len(sorted_values) - np.searchsorted(
        sorted_values, result[VALUE], side="right"
    )
    assert (
        np.abs(result["top_share"] * len(sorted_values) - n_higher)
        <= 0.002 * len(sorted_values) + 1
    ).all()
    assert (
        result["top_share"].is_monotonic_decreasing
        and result["top_share"].between(0, 1).all()
    )
    assert (result.groupby(VALUE)["top_share"].nunique() == 1).all()


def test_distinct_counts_are_within_five_percent(spark, tables, records):
    estimates = {
        row[ORIGIN]: row
        for row in origins.approx_origin_distincts(spark, tables).collect()
    }
    assert len(estimates) == records[ORIGIN].nunique()
    for origin, group in records.groupby(ORIGIN):
        exact_counts = [
            group[name].nunique() for name in ("entry_id", "importer_id", "hscode")
        ]
        assert estimates[origin].n_records == len(group)
        assert list(estimates[origin][2:]) == pytest.approx(exact_counts, rel=0.05)


def test_distinct_counts_are_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(400_000).selectExpr(
        f"string(floor(log2(id + 1))) AS {ORIGIN}", "id"
    )
    baseline = rows(estimate_distinct_counts(df.coalesce(1), {"n": "id"}), ORIGIN)
    with_duplicates = rows(
        estimate_distinct_counts(df.union(df).repartition(7), {"n": "id"}), ORIGIN
    )
    assert [n for _, _, n in baseline] == [n for _, _, n in with_duplicates]
    assert [n for _, _, n in baseline] == pytest.approx(
        [n_records for _, n_records, _ in baseline], rel=0.05
    )


def test_stratified_sample_covers_every_origin_without_bias(spark, tables, records):
    sample = (
        origins.origin_stratified_sample(spark, tables)
        .toPandas()
        .sort_values(RECORD_ID)
    )
    assert sample[ORIGIN].nunique(dropna=False) == records[ORIGIN].nunique()
    for origin, group in records.groupby(ORIGIN):
        group_sample = sample[sample[ORIGIN] == origin]
        sample_size = min(len(group), 200)
        indices = np.flatnonzero(group[RECORD_ID].isin(group_sample[RECORD_ID]))
        assert len(indices) == sample_size and list(group_sample["sample_no"]) == list(
            range(sample_size)
        )
        assert (group_sample["weight"] == len(group) / sample_size).all()
        np.testing.assert_array_equal(group_sample[VALUE], group[VALUE].iloc[indices])
        assert len(group) <= 200 or 0.38 < (indices + 1).mean() / len(group) < 0.62


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_tables):
    def sample_ids(df, seed):
        return rows(
            stratified_sample(df, ORIGIN, 5, RECORD_ID, seed).select(RECORD_ID),
            RECORD_ID,
        )

    records = CUSTOMS_RECORDS.read(spark, awkward_tables)
    assert (
        sample_ids(records, seed=0)
        == sample_ids(records.repartition(5, "port"), seed=0)
        != sample_ids(records, seed=1)
    )
