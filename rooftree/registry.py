"""Registry of jobs by name. Each job takes a SparkSession and an input data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rooftree.ingest import jobs as ingest
from rooftree.matching import jobs as matching
from rooftree.models import jobs as models
from rooftree.plans import jobs as plans
from rooftree.quality import jobs as quality
from rooftree.reports import jobs as reports

Job = Callable[[SparkSession, str], DataFrame]
