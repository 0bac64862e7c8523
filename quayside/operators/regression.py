"""Additive models that predict a target from numeric features plus one effect per factor level.

The input is scanned once and aggregated into cells, one per combination of factor levels. Fitting uses only these.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.lookup import Lookup, fits_broadcast
from quayside.workspace import checkpointed

# The L2 penalty keeps the fit well-defined when features are constant or collinear.
RIDGE = 1e-3
SWEEPS_PER_CHECKPOINT = 2


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. `weights` holds each target's intercept and coefficients; `effects` has a lookup per factor."""

    features: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    effects: Sequence[Lookup]

    def predict(
        self, df: DataFrame, output_cols: Mapping[str, str], position: str
    ) -> DataFrame:
        """Add each target's prediction as `output_cols[target]`. Null and unseen levels have zero effect.

        A model fitted on empty input predicts null.
        """
        if not self.weights:
            return df.withColumns(
                {name: F.lit(None).cast("double") for name in output_cols.values()}
            )
        terms = [F.lit(1.0), *map(F.col, self.features)]
        df = df.withColumns(
            {
                name: _dot(self.weights[target], terms)
                for target, name in output_cols.items()
            }
        )
        adjusted_predictions = {
            name: F.col(name) + _effect_on(target)
            for target, name in output_cols.items()
        }
        for effect_lookup in self.effects:
            df = (
                effect_lookup.join(df, "left", spread_by=position)
                .withColumns(adjusted_predictions)
                .drop("_effect")
            )
        return df


def fit_additive(
    df: DataFrame,
    targets: Sequence[str],
    features: Sequence[str],
    factors: Sequence[str],
    shrinkage: float,
) -> AdditiveModel:
    """Fit the features by least squares, then fit each factor in turn to the residuals.

    An effect is its level's mean residual, smoothed with `shrinkage` pseudo-observations of 0 so that rare levels
    stay close to the overall fit. Targets and features must be finite.
    """
    terms = ["_one", *features]
    pairs = list(product(terms, [*terms, *targets]))
    cells_df = checkpointed(
        df.withColumn("_one", F.lit(1.0))
        .groupBy(*factors)
        .agg(
            *[
                F.expr(f"sum({left} * {right}) AS {left}_by_{right}")
                for left, right in pairs
            ]
        )
        .withColumn("_cell", F.xxhash64(*factors))
    )
    [totals] = cells_df.selectExpr(
        *[f"sum({left}_by_{right})" for left, right in pairs]
    ).collect()
    if totals[0] is None:
        return AdditiveModel(features, {}, [])
    gram, moments = np.hsplit(np.reshape(totals, (len(terms), -1)), [len(terms)])
    penalty = np.diag([0.0] + [RIDGE] * len(features))
    weights = dict(zip(targets, np.linalg.lstsq(gram + penalty, moments)[0].T.tolist()))

    n_rows = F.col("_one_by__one")
    term_sums = [F.col(f"_one_by_{term}") for term in terms]
    residuals_df = cells_df.withColumns(
        {t: F.col(f"_one_by_{t}") - _dot(weights[t], term_sums) for t in targets}
    )
    mean_residual = F.struct(
        *[(F.sum(t) / (F.sum(n_rows) + shrinkage)).alias(t) for t in targets]
    )
    updated_residuals = {t: F.col(t) - n_rows * _effect_on(t) for t in targets}
    effects = []
    for factor in factors:
        if effects:
            residuals_df = (
                effects[-1]
                .join(residuals_df, "left", spread_by="_cell")
                .withColumns(updated_residuals)
                .drop("_effect")
            )
        by_level = residuals_df.filter(F.isnotnull(factor)).groupBy(factor)
        effects.append(
            Lookup.measured(by_level.agg(mean_residual.alias("_effect")), factor)
        )
    return AdditiveModel(features, weights, effects)


def adjusted_means(
    df: DataFrame, key: str, confounder: str, target: str, n_sweeps: int
) -> DataFrame:
    """Return `n_values`, the `raw` mean of `target` and its mean `adjusted` for `confounder`, per key.

    Uses backfitting with effects initialized to 0. Each sweep sets every key's level to the mean of the target
    minus the confounder's effect, then every effect to the mean of the target minus the key's level.
    """
    if n_sweeps < 1:
        raise ValueError(f"The number of sweeps must be at least 1, got {n_sweeps}.")
    cells_df = checkpointed(
        df.dropna(subset=[key, confounder, target])
        .groupBy(key, confounder)
        .agg(F.count("*").alias("n"), F.sum(target).alias("total"))
    )
    # Levels and effects are aggregated from the cells, so the cell count bounds their size.
    can_broadcast = fits_broadcast(cells_df)

    def refit(factor: str, other_factor: str, other_fit_df: DataFrame) -> DataFrame:
        joined_df = Lookup(other_fit_df, other_factor, can_broadcast).join(
            cells_df, "inner", spread_by=factor
        )
        return joined_df.groupBy(factor).agg(
            F.expr("sum(total - n * adjusted) / sum(n) AS adjusted")
        )

    raw_means_df = cells_df.groupBy(key).agg(
        F.sum("n").alias("n_values"), F.expr("sum(total) / sum(n) AS raw")
    )
    levels_df = raw_means_df.select(key, F.col("raw").alias("adjusted"))
    for sweep in range(1, n_sweeps):
        levels_df = refit(key, confounder, refit(confounder, key, levels_df))
        if sweep % SWEEPS_PER_CHECKPOINT == 0:
            levels_df = checkpointed(levels_df)
    return raw_means_df.join(levels_df, key)


def _effect_on(target: str) -> Column:
    return F.expr(f"coalesce(_effect.{target}, 0D)")


def _dot(weights: Sequence[float], terms: Sequence[Column]) -> Column:
    return sum(term * weight for weight, term in zip(weights, terms))
