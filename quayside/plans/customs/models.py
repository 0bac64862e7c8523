"""Imputation models for missing values and missing or invalid origins, which the report would otherwise exclude.

Each model also scores a holdout set so that its error can be measured. The holdout split is by declaration
to avoid leakage between similar line items of the same declaration.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import finite_exp, is_positive_finite, nan_to_null
from quayside.operators.lookup import Lookup, fits_broadcast
from quayside.operators.regression import fit_additive
from quayside.plans.customs.columns import EXPORT, GOODS, ORIGIN, RECORD_ID, VALUE
from quayside.plans.customs.quality import normalize_origin
from quayside.workspace import run_concurrently

HOLDOUT_MODULUS = 5
FEATURE_COLUMNS = (EXPORT, "importer_id", GOODS)


def is_held_out() -> Column:
    return F.coalesce(F.col("entry_id") % HOLDOUT_MODULUS == 0, F.lit(False))


def estimate_values(records: DataFrame) -> DataFrame:
    """Predict `estimated_value` for records without a value (`role` is "missing") and for holdout records.

    Log value is modelled as linear in log mass, plus one additive effect for the goods
    and one for the origin.
    """
    has_mass = is_positive_finite("netmasskg")
    features = records.withColumns(
        {
            "log_mass": F.when(has_mass, F.log("netmasskg")).otherwise(0.0),
            "no_mass": F.when(has_mass, 0.0).otherwise(1.0),
        }
    )
    is_labelled = is_positive_finite(VALUE)
    training = features.filter(is_labelled & ~is_held_out()).withColumn(
        "log_value", F.log(VALUE)
    )
    model = fit_additive(
        training, ["log_value"], ["log_mass", "no_mass"], [GOODS, ORIGIN], shrinkage=0.5
    )

    role = F.when(is_labelled & is_held_out(), "holdout").when(
        F.isnull(nan_to_null(VALUE)), "missing"
    )
    to_score = features.withColumn("role", role).filter(F.isnotnull("role"))
    return model.predict(to_score, {"log_value": "estimate"}, RECORD_ID).select(
        RECORD_ID,
        "role",
        nan_to_null(VALUE).alias("actual_value"),
        finite_exp("estimate").alias("estimated_value"),
    )


def predict_origins(records: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Predict `guessed_origin` for records without a valid origin (`role` is "unlabelled") and for holdout records.

    In order of precedence, use the normalized origin, the origin of the declaration's other line items, the
    highest-confidence prediction from exporting country, importer or goods, and the most frequent origin overall.
    """
    can_broadcast = fits_broadcast(country_codes)

    def join_country_code(
        df: DataFrame, join_key: Column, output_column: str
    ) -> DataFrame:
        code_lookup = Lookup(
            country_codes.selectExpr("iso3 AS spelling", f"iso3 AS {output_column}"),
            "spelling",
            can_broadcast,
        )
        return code_lookup.join(
            df.withColumn("spelling", join_key), "left", spread_by=RECORD_ID
        )

    with_labels = join_country_code(records, F.col(ORIGIN), "label")
    is_unlabelled = F.isnull("label")
    training = with_labels.filter(~is_unlabelled & ~is_held_out())
    unlabelled_entries = Lookup.measured(
        with_labels.filter(is_unlabelled).select("entry_id").distinct(), "entry_id"
    )
    most_frequent, *label_lookups = run_concurrently(
        records.sparkSession,
        training.groupBy("label").count().orderBy(F.desc("count"), "label").first,
        partial(
            _build_label_lookup,
            unlabelled_entries.join(training, "semi", spread_by=RECORD_ID),
            "entry_id",
        ),
        *[
            partial(_build_label_lookup, training, feature)
            for feature in FEATURE_COLUMNS
        ],
    )

    to_score = join_country_code(
        with_labels.filter(is_unlabelled | is_held_out()),
        F.when(is_unlabelled, normalize_origin()),
        "respelt",
    )
    for lookup in label_lookups:
        to_score = lookup.join(to_score, "left", spread_by=RECORD_ID)
    most_confident_label = F.greatest(
        *[f"by_{feature}" for feature in FEATURE_COLUMNS]
    )["label"]
    prediction = F.coalesce(
        "respelt",
        "by_entry_id.label",
        most_confident_label,
        F.lit(most_frequent.label if most_frequent else None),
    )
    role = F.when(is_unlabelled, "unlabelled").otherwise("holdout")
    return to_score.select(
        RECORD_ID, role.alias("role"), ORIGIN, prediction.alias("guessed_origin")
    )


def _build_label_lookup(training: DataFrame, clue: str) -> Lookup:
    """Map each value of the feature column `clue` to its most frequent label and that label's smoothed share.

    Smoothing penalizes small samples. Counts are of declarations, not line items, so no one declaration dominates.
    """
    most_frequent = F.max(F.struct("count", "label"))
    prediction = F.struct(
        (most_frequent["count"] / (F.sum("count") + 1)).alias("confidence"),
        most_frequent["label"].alias("label"),
    )
    deduplicated = training.filter(F.isnotnull(clue)).dropDuplicates(
        [clue, "entry_id", "label"]
    )
    label_counts = deduplicated.groupBy(clue, "label").count()
    return Lookup.measured(
        label_counts.groupBy(clue).agg(prediction.alias(f"by_{clue}")), clue
    )
