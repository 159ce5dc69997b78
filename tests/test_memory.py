"""Tests that memory held by completed steps is released while the job is still running."""

import gc
import weakref
from types import SimpleNamespace
from unittest import mock

import pytest

from comarca import memory
from comarca.session import with_settings
from comarca.storage import materialize, staged


@pytest.fixture
def commands(monkeypatch):
    """Spy on JVM diagnostic commands and make the next memory release due immediately."""
    spy = mock.Mock(wraps=memory._diagnostic_command)
    monkeypatch.setattr(memory, "_diagnostic_command", spy)
    monkeypatch.setattr(memory, "_next_release", 0.0)
    return spy


@pytest.fixture
def as_on_cluster(monkeypatch):
    monkeypatch.setattr(memory, "_runs_tasks", lambda spark: False)


def test_materialize_frees_unreferenced_objects(spark, commands, as_on_cluster):
    jvm, df = spark._jvm, spark.range(3)
    java_object = jvm.java.util.ArrayList()
    jvm_ref = jvm.java.lang.ref.WeakReference(java_object)
    python_ref = weakref.ref(df._jdf)
    # A full GC promotes both objects to the old generation, which minor collections skip.
    jvm.System.gc()
    gc.collect()
    spark.sparkContext._gateway._gateway_client.garbage_collect_object(
        java_object._target_id, False
    )
    del df

    assert materialize(spark.range(3)).count() == 3
    assert python_ref() is None and jvm_ref.get() is None
    commands.assert_called_once_with(spark, "systemTrimNativeHeap")


def test_memory_release_is_throttled(spark, commands, as_on_cluster, monkeypatch):
    next_release = 12 + 2 * memory.WORK_PER_RELEASE
    clock = iter([10, 12, next_release - 1, next_release, next_release + 1])
    monkeypatch.setattr(memory, "time", SimpleNamespace(monotonic=lambda: next(clock)))
    for expected_calls in (1, 1, 2):
        memory.release_memory(spark)
        assert commands.call_count == expected_calls


def test_memory_release_is_skipped_in_local_mode(spark, commands):
    materialize(spark.range(3))
    commands.assert_not_called()


def test_materialize_tolerates_unsupported_jvm_command(
    spark, as_on_cluster, monkeypatch
):
    run_command = memory._diagnostic_command
    assert "JDK" in run_command(spark, "vmVersion")
    monkeypatch.setattr(
        memory, "_diagnostic_command", lambda spark, _: run_command(spark, "missing")
    )
    monkeypatch.setattr(memory, "_next_release", 0.0)
    assert materialize(spark.range(3)).count() == 3


def test_staged_temporarily_sets_simple_explain_mode(spark):
    config_key = "spark.sql.ui.explainMode"

    @staged
    def select_explain_mode(df):
        return df.selectExpr(f"'{spark.conf.get(config_key)}' AS mode")

    with with_settings(spark, {config_key: "formatted"}):
        assert select_explain_mode(spark.range(1)).collect() == [("simple",)]
        assert spark.conf.get(config_key) == "formatted"
