"""Keeping the derived tables fresh while landing files keep arriving.

One cycle takes every new landing file (``ingest_available``) and then runs
the incremental refresh of the derived tables. The freshness target is an
upper bound on staleness: the interval between cycles plus one cycle's run
time must stay under it (one hour for the gold tables), so the default
interval is 15 minutes. Each cycle patches the groups that new rows touch, and
the refresh log gets one row per table per cycle.

A stop at any point is safe: the stream of files resumes from its
checkpoint, and the refresh resumes from the batches the log records as
processed.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import pipeline
from marketlake.schemas import DERIVED_TABLES
from marketlake.streaming.ingest import ingest_available

logger = logging.getLogger(__name__)

DEFAULT_INTERVAL_SECONDS = 15 * 60
FRESHNESS_TARGET_SECONDS = 60 * 60


def refresh_cycle(spark: SparkSession, landing_root: str, root: str,
                  targets: tuple[str, ...] = DERIVED_TABLES,
                  full_tables: tuple[str, ...] = ()) -> DataFrame:
    """Ingest what has landed, then refresh ``targets``; returns the cycle's log rows."""
    ingest_available(spark, landing_root, root)
    return pipeline.refresh_pipeline(spark, root, targets, full_tables=full_tables,
                                     trigger="SCHEDULED")


def stream_refresh(spark: SparkSession, landing_root: str, root: str,
                   targets: tuple[str, ...] = DERIVED_TABLES,
                   interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
                   max_cycles: int | None = None) -> None:
    """Run refresh cycles every ``interval_seconds`` until ``max_cycles`` (forever if None).

    A cycle too slow for the freshness target is logged as a warning, and the
    next one starts at once.
    """
    cycles = 0
    while max_cycles is None or cycles < max_cycles:
        started = time.monotonic()
        refresh_cycle(spark, landing_root, root, targets)
        took = time.monotonic() - started
        cycles += 1
        if took + interval_seconds > FRESHNESS_TARGET_SECONDS:
            logger.warning("a refresh cycle took %.0f s; with a %d s interval the tables are staler than %d s",
                           took, interval_seconds, FRESHNESS_TARGET_SECONDS)
        if max_cycles is None or cycles < max_cycles:
            time.sleep(max(0.0, interval_seconds - took))
