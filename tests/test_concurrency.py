"""Tests for thread-safe memoization of results and exceptions."""

import time
from functools import partial

import pytest

from comarca.concurrency import once_per_name, run_concurrently


def test_threads_share_one_result_per_name(spark):
    calls = []

    @once_per_name
    def slow_upper(name):
        calls.append(name)
        time.sleep(0.05)
        return name.upper()

    assert run_concurrently(
        spark, (partial(slow_upper, name) for name in "abab")
    ) == list("ABAB")
    assert sorted(calls) == ["a", "b"]


def test_exception_propagates_to_every_caller_without_retry():
    calls = []

    @once_per_name
    def fail(name):
        calls.append(name)
        raise OSError(name)

    for _ in range(2):
        with pytest.raises(OSError, match="a"):
            fail("a")
    assert calls == ["a"]
