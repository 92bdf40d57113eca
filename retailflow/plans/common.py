"""Helpers shared by the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from retailflow.sources.tables import read_table

log = logging.getLogger("retailflow")


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read the named raw tables with their declared schemas."""
    return [read_table(spark, tables_dir, n) for n in names]


def report(job: str, what: str, value) -> None:
    """Log a figure a job reports (row counts, counts per reason)."""
    log.info("%s: %s = %s", job, what, value)
