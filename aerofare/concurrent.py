"""Submitting independent Spark actions at the same time.

Each action runs in its own Python thread, which PySpark pins to its own JVM thread,
so Spark schedules their jobs side by side. Small jobs are bound by scheduling
overhead, and a large job rarely keeps every executor busy through its tail, so
overlapping independent work shortens the wall time without changing any result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target


def run_all(spark: SparkSession, jobs: Sequence[Callable[[], Any]], parallelism: int) -> list:
    """Results of ``jobs`` in their order, at most ``parallelism`` running at once."""
    if parallelism <= 1 or len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [f.result() for f in futures]


def run_together(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run every job at once and wait for all of them."""
    return run_all(spark, jobs, len(jobs))
