"""Concurrent execution of long-running jobs with a shared stop signal."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import SparkSession

from deskroute.errors import DeskrouteError


@dataclass(frozen=True)
class Live:
    """Trigger that polls for new input at intervals of ``every`` seconds until ``stop`` is set."""

    every: float = 0.25
    stop: Event = field(default_factory=Event)

    def wait_until(self, condition: Callable[[], bool], seconds: float = 3600) -> None:
        """Block until ``condition`` returns true; raise if the jobs stop or the timeout expires."""
        deadline = time.monotonic() + seconds
        while not condition():
            if self.stop.wait(self.every) or time.monotonic() > deadline:
                raise DeskrouteError("the running jobs did not get that far")


@contextmanager
def running(
    spark: SparkSession, live: Live, *jobs: Callable[[Live], None]
) -> Iterator[Live]:
    """Run each job in its own thread for the duration of the ``with`` block.

    If a job fails, all jobs are stopped and the exception is re-raised. Each job has its own
    scheduler pool, so under ``spark.scheduler.mode=FAIR`` a long job cannot starve the others.
    """

    def run_job(index: int, job: Callable[[Live], None]) -> None:
        spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", f"deskroute-{index}"
        )
        try:
            job(live)
        finally:
            live.stop.set()

    with ThreadPoolExecutor(len(jobs)) as thread_pool:
        futures = [
            thread_pool.submit(run_job, *indexed_job) for indexed_job in enumerate(jobs)
        ]
        try:
            yield live
        finally:
            live.stop.set()
            for future in futures:
                future.result()
