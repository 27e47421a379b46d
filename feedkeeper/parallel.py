"""Running independent Spark jobs of one application at the same time.

Spark schedules jobs submitted from different driver threads concurrently,
so independent writes (a batch's silver and quarantine, or the five feeds of
a daily run) share the cluster instead of queueing one after another. Errors
propagate to the caller after every job has finished or failed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")


def run_all(tasks: list[Callable[[], R]], max_workers: int | None = None) -> list[R]:
    """Run the callables in driver threads and return their results in order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
