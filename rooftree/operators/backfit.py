"""Backfitting: fit additive effects of categorical factors, each controlling for the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.joins import fits_broadcast
from rooftree.workspace import materialize


def backfit(
    df: DataFrame,
    target: Column,
    factor: str,
    controls: Sequence[str],
    *,
    sweeps: int,
    shrinkage: float,
) -> DataFrame:
    """Return one row per level of `factor`, with `n_rows` and its `effect` on the centred `target`.

    All effects start at zero. Each sweep updates `factor` and then each of `controls`, setting a
    level's effect to the sum of its partial residuals divided by (row count + `shrinkage`).
    Input columns must not contain nulls.

    The input is scanned once and aggregated to one cell per combination of levels. `factor` may
    have any cardinality, since a window holds only one level's cells or combinations of `controls`.
    """
    cells = materialize(
        df.groupBy(factor, *controls).agg(
            F.count("*").alias("n"), F.sum(target).alias("total")
        )
    )
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0]
    cells = cells.withColumn("total", F.col("total") - F.col("n") * mean)

    effect_cols = [f"effect_of_{name}" for name in controls]

    def compute_residual(columns: Sequence[str]) -> Column:
        return F.col("total") - F.col("n") * sum(map(F.col, columns), F.lit(0.0))

    def refit(name: str, other_effect_cols: Sequence[str]) -> Column:
        window = Window.partitionBy(name)
        return F.sum(compute_residual(other_effect_cols)).over(window) / (
            F.sum("n").over(window) + shrinkage
        )

    control_effects = materialize(
        cells.select(*controls)
        .distinct()
        .withColumns(dict.fromkeys(effect_cols, F.lit(0.0)))
    )
    can_broadcast = fits_broadcast(control_effects)

    def join_to_cells(effects: DataFrame) -> DataFrame:
        return cells.join(
            F.broadcast(effects) if can_broadcast else effects, list(controls)
        )

    # Skip updating the controls in the final sweep, as it cannot affect the result.
    for _ in range(sweeps - 1):
        control_effects = (
            join_to_cells(control_effects)
            .withColumn("effect", refit(factor, effect_cols))
            .groupBy(*controls, *effect_cols)
            .agg(
                F.sum(compute_residual(["effect"])).alias("total"),
                F.sum("n").alias("n"),
            )
        )
        for name, effect_col in zip(controls, effect_cols):
            control_effects = control_effects.withColumn(
                effect_col, refit(name, [c for c in effect_cols if c != effect_col])
            )
        control_effects = materialize(control_effects.select(*controls, *effect_cols))

    effect = F.sum(compute_residual(effect_cols)) / (F.sum("n") + shrinkage)
    return (
        join_to_cells(control_effects)
        .groupBy(factor)
        .agg(F.sum("n").alias("n_rows"), effect.alias("effect"))
    )
