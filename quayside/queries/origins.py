"""Queries that aggregate records by country of origin, and that validate and impute origin codes."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.values import nan_to_null
from quayside.operators.clipping import clipped_mean
from quayside.operators.sampling import stratified_sample
from quayside.plans.customs import origins
from quayside.plans.customs.amendments import run_mean_refresh
from quayside.plans.customs.columns import CHINA, GOODS, ORIGIN, RECORD_ID, VALUE
from quayside.plans.customs.models import predict_origins
from quayside.plans.customs.quality import audit_origins, compute_cleaned_means
from quayside.plans.customs.report import compute_origin_means
from quayside.sources.tables import CUSTOMS_AMENDMENTS, CUSTOMS_RECORDS, ORIGIN_CODES
from quayside.workspace import new_scratch_path


def group_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact mean dutiable value per origin."""
    return compute_origin_means(CUSTOMS_RECORDS.read(spark, sf_dir))


def origin_cleaned_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each origin's mean before and after merging amendments, deduplicating and normalising origin codes."""
    records = CUSTOMS_RECORDS.read(spark, sf_dir)
    amendments = CUSTOMS_AMENDMENTS.read(spark, sf_dir)
    return compute_cleaned_means(records, amendments, ORIGIN_CODES.read(spark, sf_dir))


def origin_clipped_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each origin's sigma-clipped mean, excluding order-of-magnitude outliers such as data entry errors."""
    return clipped_mean(CUSTOMS_RECORDS.read(spark, sf_dir), ORIGIN, VALUE, RECORD_ID)


def origin_goods_adjusted_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each origin's geometric mean value, both raw and adjusted for its mix of goods."""
    return origins.compute_goods_adjusted_means(CUSTOMS_RECORDS.read(spark, sf_dir))


def origin_month_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each origin's monthly mean value, running mean and month-over-month ratio."""
    return origins.compute_monthly_trend(CUSTOMS_RECORDS.read(spark, sf_dir))


def origin_mean_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a snapshot of the per-origin means after each month's amendments are applied."""
    records = CUSTOMS_RECORDS.read(spark, sf_dir)
    amendments = CUSTOMS_AMENDMENTS.read(spark, sf_dir)
    return run_mean_refresh(records, amendments, new_scratch_path(spark, "means"))


def origin_totals_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up record counts, value and duties by origin, with trade zone subtotals and a grand total."""
    return origins.roll_up_by_trade_zone(
        CUSTOMS_RECORDS.read(spark, sf_dir), ORIGIN_CODES.read(spark, sf_dir)
    )


def origin_goods_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank goods from China by total dutiable value."""
    return origins.rank_goods_by_value(CUSTOMS_RECORDS.read(spark, sf_dir), CHINA)


def approx_origin_distincts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct declarations, importers and HS codes per origin."""
    columns_by_alias = {
        "n_entries": "entry_id",
        "n_importers": "importer_id",
        "n_goods": GOODS,
    }
    return origins.estimate_distinct_counts(
        CUSTOMS_RECORDS.read(spark, sf_dir), columns_by_alias
    )


def origin_stratified_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 200 random records per origin, with sampling weights, avoiding the bias of taking the first rows."""
    sample = stratified_sample(
        CUSTOMS_RECORDS.read(spark, sf_dir), ORIGIN, size=200, position=RECORD_ID
    )
    return sample.select(
        ORIGIN, "sample_no", "weight", RECORD_ID, nan_to_null(VALUE).alias(VALUE)
    )


def origin_code_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each distinct raw origin code as listed, fixable, missing or unknown, and report its total value."""
    return audit_origins(
        CUSTOMS_RECORDS.read(spark, sf_dir), ORIGIN_CODES.read(spark, sf_dir)
    )


def origin_guess_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the origin of records without a valid one, and of held-out records for evaluation."""
    return predict_origins(
        CUSTOMS_RECORDS.read(spark, sf_dir), ORIGIN_CODES.read(spark, sf_dir)
    )
