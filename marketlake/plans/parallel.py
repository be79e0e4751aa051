"""Running independent Spark actions at the same time.

Spark schedules jobs submitted from several threads of one application side
by side, so small independent writes (one per table, say) overlap their
scheduling latency instead of queueing behind each other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, TypeVar

R = TypeVar("R")


def run_concurrently(tasks: list[Callable[[], R]]) -> list[R]:
    """Run each task in its own thread and return their results in order.

    The first task error is raised once all tasks have finished.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
