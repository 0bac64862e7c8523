"""Test that the models beat naive baselines on holdout data, avoid label leakage and score every eligible row."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.operators.regression import fit_additive
from quayside.plans.customs.columns import EXPORT, ORIGIN, RECORD_ID, VALUE
from quayside.plans.customs.models import estimate_values, predict_origins, is_held_out
from quayside.plans.runs.scaling import predict_times
from quayside.queries import origins, runs, values
from quayside.queries.logs_sql import RUN_TIMING_REPORT
from quayside.sources.tables import CUSTOMS_RECORDS, JOB_RUNS, ORIGIN_CODES, RUN_LOGS
from tests.support import assert_matches_sql, column

HELD_OUT_RUNS_SQL = f"""
SELECT run_id, sequential_seconds, parallel_seconds FROM ({RUN_TIMING_REPORT}) JOIN job_runs USING (run_id)
WHERE task = 'TOTAL' AND run_id % 5 = 0 AND n_rows > 0 AND n_processes > 1
    AND sequential_seconds > 0 AND parallel_seconds > 0"""


@pytest.fixture
def sample_tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


def read(tables_dir, table_name):
    return pd.read_parquet(f"{tables_dir}/{table_name}.parquet")


def is_positive_finite(series):
    return series.astype(float).between(0, np.inf, inclusive="neither")


def test_additive_model_recovers_slope_and_effects(spark, any_limits):
    train_df = spark.range(600).selectExpr(
        "double(id div 3) AS x", "id % 3 AS level", "2 * x + level AS y"
    )
    model = fit_additive(train_df, ["y"], ["x"], ["level"], shrinkage=0.0)
    test_df = spark.createDataFrame(
        [(1.0, 0), (2.0, 2), (3.0, 77), (4.0, None)], "x double, level bigint"
    )
    assert column(
        model.predict(test_df, {"y": "y"}, position="x"), "y", "x"
    ) == pytest.approx([2, 6, 7, 9], abs=1e-4)


def test_estimates_all_missing_and_holdout_values(spark, tables):
    records = read(tables, "customs_records").set_index(RECORD_ID)
    roles = dict.fromkeys(records.index[records[VALUE].isna()], "missing")
    roles |= dict.fromkeys(
        records.index[is_positive_finite(records[VALUE]) & (records.entry_id % 5 == 0)],
        "holdout",
    )
    result = values.value_estimate_model(spark, tables).toPandas()
    assert sorted(zip(result[RECORD_ID], result.role)) == sorted(roles.items())
    np.testing.assert_array_equal(
        result.actual_value, records[VALUE].loc[result[RECORD_ID]]
    )
    assert is_positive_finite(result.estimated_value).all()


def test_value_estimate_rmse_is_under_half_of_constant_baseline(spark, sample_tables):
    holdout = (
        values.value_estimate_model(spark, sample_tables)
        .where("role = 'holdout'")
        .toPandas()
    )
    log_rmse = np.sqrt(
        np.mean(np.log(holdout.estimated_value / holdout.actual_value) ** 2)
    )
    assert log_rmse < 0.4 * np.log(holdout.actual_value).std()


def test_predicts_valid_origin_for_all_unlabelled_and_holdout_records(spark, tables):
    records = read(tables, "customs_records").set_index(RECORD_ID)
    codes = read(tables, "origin_codes").iso3
    roles = dict.fromkeys(records.index[records.entry_id % 5 == 0], "holdout")
    roles |= dict.fromkeys(records.index[~records[ORIGIN].isin(codes)], "unlabelled")
    result = origins.origin_guess_model(spark, tables).toPandas()
    assert sorted(zip(result[RECORD_ID], result.role)) == sorted(roles.items())
    assert result.guessed_origin.isin(codes).all()
    assert (
        result[result[ORIGIN].isin(["chn", "CHN\xa0"])].guessed_origin == "CHN"
    ).all()


def test_origin_predictions_beat_export_country_baseline(spark, sample_tables):
    holdout = (
        origins.origin_guess_model(spark, sample_tables)
        .where("role = 'holdout'")
        .toPandas()
    )
    holdout = holdout.merge(read(sample_tables, "customs_records")[[RECORD_ID, EXPORT]])
    assert (holdout.guessed_origin == holdout[ORIGIN]).mean() > (
        holdout[EXPORT] == holdout[ORIGIN]
    ).mean() + 0.05


def test_holdout_labels_and_duties_do_not_leak_into_predictions(spark, awkward_tables):
    records = CUSTOMS_RECORDS.read(spark, awkward_tables)
    codes = ORIGIN_CODES.read(spark, awkward_tables)
    rescaled_df = records.withColumn(
        VALUE, F.when(is_held_out(), F.col(VALUE) * 99).otherwise(F.col(VALUE))
    )
    assert column(
        estimate_values(rescaled_df.drop("dutiestaxes")), "estimated_value", RECORD_ID
    ) == pytest.approx(column(estimate_values(records), "estimated_value", RECORD_ID))
    is_relabelled = is_held_out() & F.col(ORIGIN).isin("CHN", "JPN")
    relabelled_df = records.withColumn(
        ORIGIN, F.when(is_relabelled, "FIN").otherwise(F.col(ORIGIN))
    )
    assert column(
        predict_origins(relabelled_df, codes), "guessed_origin", RECORD_ID
    ) == column(predict_origins(records, codes), "guessed_origin", RECORD_ID)


def test_predicts_times_for_all_holdout_runs(spark, tables):
    result = runs.run_time_model(spark, tables)
    assert_matches_sql(result.select(result.columns[:3]), HELD_OUT_RUNS_SQL, tables)
    assert is_positive_finite(
        result.toPandas()[["predicted_sequential", "predicted_parallel"]].melt().value
    ).all()


def test_run_time_median_log_error_is_within_tolerance(spark, sample_tables):
    result = runs.run_time_model(spark, sample_tables).toPandas()
    for phase in ("sequential", "parallel"):
        assert (
            np.log(result[f"predicted_{phase}"] / result[f"{phase}_seconds"])
            .abs()
            .median()
            < 0.3
        )


def test_empty_training_set_predicts_null_except_for_misspelt_origins(
    spark, awkward_tables
):
    records = CUSTOMS_RECORDS.read(spark, awkward_tables).where(is_held_out())
    logs = RUN_LOGS.read(spark, awkward_tables).where("run_id % 5 = 0")
    for result in (
        estimate_values(records),
        predict_times(logs, JOB_RUNS.read(spark, awkward_tables)),
    ):
        assert {row[-1] for row in result.collect()} == {None}
    for row in predict_origins(
        records, ORIGIN_CODES.read(spark, awkward_tables)
    ).collect():
        assert row.guessed_origin == (
            "CHN" if row[ORIGIN] in ("chn", " CHN", "CHN\xa0", "CHN\n") else None
        )
