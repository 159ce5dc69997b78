"""Helpers for checking physical plans for operators that do not scale."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from comarca.session import with_settings

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition stages
# for anything other than a literal table or a global aggregate.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Coalesce 1\b"
    r"|Exchange SinglePartition.*\n(?!.*(LocalTableScan|Aggregate\(keys?=\[\]))"
)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` prints it."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def only_scalable_plans() -> Iterator[None]:
    """Fail on any unscalable plan that is written, checkpointed or collected within the block."""

    def assert_scalable(df: DataFrame) -> None:
        plan = physical_plan(df)
        assert not _UNSCALABLE_PLAN_PATTERN.search(plan), plan

    with _intercept_actions(assert_scalable):
        yield


@contextmanager
def counted_scans(spark: SparkSession) -> Iterator[Counter[str]]:
    """Count the file scans in plans executed within the block, by file or directory name."""
    scans: Counter[str] = Counter()

    def record_scans(df: DataFrame) -> None:
        scans.update(
            re.findall(r"FileIndex\(1 paths\)\[.*?([^/]+?)\]", physical_plan(df))
        )

    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with _intercept_actions(record_scans):
            yield scans


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records it writes."""
    return sum(stage.shuffleWriteRecords() for stage in _collect_stages(spark, action))


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows it reads from files."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))


def count_gateway_calls(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count its Py4J calls into the JVM, excluding object releases."""
    client = spark.sparkContext._gateway._gateway_client
    with mock.patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_spy:
        action()
    return sum(not call.args[0].startswith("m\n") for call in send_spy.call_args_list)


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


@contextmanager
def _intercept_actions(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    def wrap_action(action):
        def wrapper(df: DataFrame, *args):
            inspect(df)
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(wrap_action(DataFrame.write.fget)))
        for action in ("checkpoint", "collect", "toArrow"):
            patch.setattr(DataFrame, action, wrap_action(getattr(DataFrame, action)))
        yield
