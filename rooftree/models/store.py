"""Persist fitted models and their evaluation metrics in the lake, keyed by model name."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rooftree.schemas import DOUBLE, TEXT, build_schema
from rooftree.sources.lake import Lake
from rooftree.sources.tables import ParquetTable

log = logging.getLogger(__name__)

_METRICS_SCHEMA = build_schema(figure=TEXT, value=DOUBLE)


def save_model(lake: Lake, name: str, model: PipelineModel) -> None:
    """Save a fitted model, overwriting any previous version."""
    model.write().overwrite().save(lake.path(f"models/{name}/model"))


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load a stored model."""
    return PipelineModel.load(lake.path(f"models/{name}/model"))


def report_metrics(lake: Lake, name: str, metrics: Mapping[str, float | None]) -> None:
    """Log a model's holdout metrics and save them alongside the model."""
    log.info("quality of %s: %s", name, dict(metrics))
    stack_args = [
        literal
        for metric, value in metrics.items()
        for literal in (F.lit(metric), F.lit(value).cast("double"))
    ]
    metrics_df = lake.spark.tvf.stack(F.lit(len(metrics)), *stack_args)
    _get_metrics_table(lake, name).overwrite(metrics_df.toDF(*_METRICS_SCHEMA.names))


def read_metrics(lake: Lake, name: str) -> dict[str, float | None]:
    """Return the most recently reported metrics for a model."""
    return {
        row.figure: row.value for row in _get_metrics_table(lake, name).read().collect()
    }


def _get_metrics_table(lake: Lake, name: str) -> ParquetTable:
    return lake.table(f"models/{name}/quality", _METRICS_SCHEMA)
