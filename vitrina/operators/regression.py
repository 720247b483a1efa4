"""Regression for categorical features (e.g. artist, museum) too high-cardinality to one-hot encode."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vitrina.operators.skew import skew_join
from vitrina.sources.scratch import checkpoint


def with_estimate(
    df: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    shrinkage: float = 2.0,
) -> DataFrame:
    """Fit on rows with a non-null ``label`` and add the prediction to all rows as ``estimate``.

    The model is a ridge regression on ``numbers`` plus an effect for each of ``categories``, fitted
    sequentially. Each effect is the category's mean residual, smoothed with ``shrinkage``
    zero-residual pseudo-observations. Effects are kept in DataFrames so they scale with the data.
    Array columns use the mean effect of their elements. Missing numeric values are mean-imputed
    and unseen categories have zero effect, so the estimate is never null.
    """
    df = df.withColumn(
        "estimate", _fit_ridge(df.dropna(subset=[label]), label, numbers)
    )
    residual = F.col(label) - F.col("estimate")
    effect = (F.sum(residual) / (F.count(label) + shrinkage)).alias("_effect")
    for category in categories:
        if isinstance(df.schema[category].dataType, ArrayType):
            df = checkpoint(df)
            exploded = df.withColumn("_entry", F.explode(category))
            entry_effects = exploded.groupBy("_entry").agg(effect)
            effects = skew_join(
                exploded.select(category, "_entry").distinct(),
                entry_effects,
                ["_entry"],
            )
            effects = effects.groupBy(category).agg(F.avg("_effect").alias("_effect"))
        else:
            effects = df.groupBy(category).agg(effect)
        df = (
            skew_join(df, effects, [category])
            .withColumn("estimate", F.expr("estimate + coalesce(_effect, 0)"))
            .drop("_effect")
        )
    return df


def _fit_ridge(train_df: DataFrame, label: str, numbers: Sequence[str]) -> Column:
    """Solve the ridge normal equations and return the prediction expression.

    Spark aggregates the sums, so the size of the system depends only on the number of features.
    """
    columns = [*numbers, label]
    means = [mean or 0.0 for mean in train_df.agg(*map(F.avg, columns)).collect()[0]]
    centred = [
        f"coalesce({name} - {mean!r}D, 0D)" for name, mean in zip(columns, means)
    ]
    sums = [
        f"coalesce(sum({left} * {right}), 0)"
        for left in centred[:-1]
        for right in centred
    ]
    products = np.array(train_df.selectExpr(*sums).collect()[0]).reshape(
        len(numbers), len(columns)
    )

    gram, moments = products[:, :-1], products[:, -1]
    weights = np.linalg.solve(gram + np.diag(np.diag(gram) * 1e-3 + 1), moments)
    terms = [
        f"{weight!r}D * {feature}" for weight, feature in zip(weights.tolist(), centred)
    ]
    return F.expr(" + ".join(terms)) + means[-1]
