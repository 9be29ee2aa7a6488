"""Test step checkpoints, retries and output directory locking."""

import os
import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from finstress.plans.runs import RunInProgress, RunOptions, exclusive, open_run

NO_RETRY_DELAY = RunOptions(retry_seconds=0)


def run_steps(spark, output, identity, **steps):
    with open_run(spark, output, identity, NO_RETRY_DELAY) as run:
        return [run.step(name, action) for name, action in steps.items()]


def test_failed_step_is_retried_twice(spark, output):
    assert run_steps(
        spark, output, None, flaky=Mock(side_effect=[OSError, OSError, "done"])
    ) == ["done"]
    failing_step = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        run_steps(spark, output, None, broken=failing_step)
    assert failing_step.call_count == 3


@pytest.mark.parametrize(
    ("identity", "first_result"),
    [({"input": 1}, "recorded"), ({"input": 2}, "again"), (None, "again")],
)
def test_resumes_only_incomplete_run_with_same_identity(
    spark, output, identity, first_result
):
    with pytest.raises(OSError):
        run_steps(
            spark,
            output,
            {"input": 1},
            first=lambda: "recorded",
            second=Mock(side_effect=OSError),
        )
    assert run_steps(
        spark, output, identity, first=lambda: "again", second=lambda: 2
    ) == [first_result, 2]
    assert run_steps(spark, output, identity, first=lambda: "next day") == ["next day"]


def test_active_run_renews_lock_lease(spark, output):
    with exclusive(spark, output, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgress), exclusive(spark, output, lease_seconds=2):
            pass
    assert run_steps(spark, output, None, after_release=lambda: 1) == [1]


def test_stale_lock_expires(spark, output):
    lock_path = Path(output, "locks", "0000000001")
    lock_path.parent.mkdir(parents=True)
    lock_path.touch()
    with pytest.raises(RunInProgress):
        run_steps(spark, output, None)
    os.utime(lock_path, (0, time.time() - 2 * NO_RETRY_DELAY.lease_seconds))
    assert run_steps(spark, output, None, step=lambda: 1) == [1]


def test_run_aborts_after_losing_lock(spark, output):
    next_step = Mock()
    with pytest.raises(RunInProgress):
        run_steps(
            spark,
            output,
            None,
            first=Path(output, "locks", "0000000002").touch,
            later=next_step,
        )
    next_step.assert_not_called()
