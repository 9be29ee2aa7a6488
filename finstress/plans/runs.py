"""Resumable runs with an exclusive lock per output directory and a persistent journal of completed steps."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from finstress.cluster.concurrency import run_concurrently
from finstress.cluster.folders import HadoopPath

log = logging.getLogger(__name__)


class RunInProgress(Exception):
    """Raised when another run holds the lock on the output directory."""


class RunStopped(Exception):
    """Raised after the ``RunOptions.stop_after`` step completes. Restarting the run resumes from that point."""


@dataclass(frozen=True)
class RunOptions:
    """Retry, locking and pause settings for a run.

    A failed step is retried up to ``retries`` times, ``retry_seconds`` apart. A lock that has not been renewed
    for ``lease_seconds`` is considered stale. ``stop_after`` names a step after which to pause.
    """

    retries: int = 2
    retry_seconds: float = 5
    lease_seconds: float = 120
    stop_after: str | None = None


class Run:
    """Executes the steps of a run and records their results. See ``open_run``."""

    def __init__(
        self,
        journal_dir: HadoopPath,
        options: RunOptions,
        confirm_lock: Callable[[], None],
    ):
        self._journal = journal_dir
        self._options = options
        self._confirm_lock = confirm_lock

    def step(self, name: str, action: Callable[[], Any]) -> Any:
        """Run a step and record its result, or return the recorded result if the step already completed.

        The result must be JSON-serializable.
        """
        result_path = self._journal / f"{name}.json"
        if result_path.exists():
            log.info("step %s was already done", name)
            return result_path.read_json()
        result = self._attempt(name, action)
        result_path.write_json(result)
        log.info("step %s is done", name)
        if name == self._options.stop_after:
            raise RunStopped(f"stopped after {name}")
        return result

    def steps(self, actions: Mapping[str, Callable[[], Any]]) -> list[Any]:
        """Run independent steps concurrently, or sequentially if one of them is the ``stop_after`` step."""
        steps = [partial(self.step, name, action) for name, action in actions.items()]
        if self._options.stop_after in actions:
            return [step() for step in steps]
        return run_concurrently(self._journal.spark, *steps)

    def _attempt(self, name: str, action: Callable[[], Any]) -> Any:
        for retries_left in range(self._options.retries, -1, -1):
            self._confirm_lock()
            try:
                return action()
            except Exception:
                if not retries_left:
                    raise
                log.exception("step %s failed and will be tried again", name)
                time.sleep(self._options.retry_seconds)


@contextmanager
def open_run(
    spark: SparkSession,
    output: str,
    identity: Mapping[str, Any] | None,
    options: RunOptions = RunOptions(),
) -> Iterator[Run]:
    """Lock the output directory, then resume its last run or start a new one.

    A run is resumed only if it is incomplete and has the same ``identity`` (job, parameters and input).
    If ``identity`` is None, a new run always starts and any incomplete previous run is abandoned.
    """
    with exclusive(spark, output, options.lease_seconds) as confirm_lock:
        runs_dir = HadoopPath(spark, output) / "runs"
        run_number = runs_dir.last_number()
        if identity is None or not _can_resume(runs_dir.numbered(run_number), identity):
            run_number += 1
            (runs_dir.numbered(run_number) / "started.json").write_json(identity)
        yield Run(runs_dir.numbered(run_number), options, confirm_lock)
        (runs_dir.numbered(run_number) / "finished.json").write_json(True)


def read_last_run_identity(output: HadoopPath) -> Mapping[str, Any]:
    """Return the identity of the latest run in an output directory, or an empty mapping if there is none."""
    runs_dir = output / "runs"
    start_marker = runs_dir.numbered(runs_dir.last_number()) / "started.json"
    return (start_marker.exists() and start_marker.read_json()) or {}


def _can_resume(journal_dir: HadoopPath, identity: Mapping[str, Any]) -> bool:
    start_marker = journal_dir / "started.json"
    return (
        start_marker.exists()
        and not (journal_dir / "finished.json").exists()
        and start_marker.read_json() == identity
    )


@contextmanager
def exclusive(
    spark: SparkSession, output: str, lease_seconds: float = RunOptions.lease_seconds
) -> Iterator[Callable[[], None]]:
    """Lock the output directory and keep renewing the lease. Yield a callback that raises if the lock was lost.

    A stale lock is never deleted. It is superseded by the next lock number, which only one process can acquire.
    """
    locks_dir = HadoopPath(spark, output) / "locks"
    lock_number = locks_dir.last_number() + 1
    previous_lock = locks_dir.numbered(lock_number - 1)
    lock = locks_dir.numbered(lock_number)
    if (
        previous_lock.exists()
        and time.time() - previous_lock.modified_at() < lease_seconds
    ) or not lock.claim():
        raise RunInProgress(f"another run is writing to {output}")
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_seconds / 4):
            lock.touch()

    def confirm_lock() -> None:
        if locks_dir.numbered(lock_number + 1).exists():
            raise RunInProgress(f"another run has taken over {output}")

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield confirm_lock
    finally:
        released.set()
        heartbeat_thread.join()
        lock.remove()
