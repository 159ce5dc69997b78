"""Release the driver memory left behind by completed steps.

Even a job with a hundred steps keeps few live objects on the driver. However, each step's plans,
broadcasts and task metadata survive long enough to be garbage collected late, so the heap grows
instead. Native memory that the JVM frees, mostly after compilation, is retained by the allocator.
Both count toward the container's memory limit, and both grow with the number of steps and tasks.
"""

import gc
import time
from contextlib import suppress
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# The cooldown after a release, as a multiple of how long the release took. This caps the overhead.
WORK_PER_RELEASE = 30

_lock = Lock()
_next_release = 0.0


def release_memory(spark: SparkSession) -> None:
    """Return unused driver memory to the OS, unless the previous release is still in its cooldown.

    Does nothing in local mode, where the JVM also runs tasks and the next step needs the memory.
    """
    global _next_release
    with _lock:
        start_time = time.monotonic()
        if start_time < _next_release or _runs_tasks(spark):
            return
        # Python references to plans are held in cycles, which keeps those plans alive in the JVM.
        gc.collect()
        spark._jvm.System.gc()
        # Not every JVM supports this command.
        with suppress(Py4JJavaError):
            _diagnostic_command(spark, "systemTrimNativeHeap")
        end_time = time.monotonic()
        _next_release = end_time + WORK_PER_RELEASE * (end_time - start_time)


def _runs_tasks(spark: SparkSession) -> bool:
    return spark.sparkContext._jsc.isLocal()


def _diagnostic_command(spark: SparkSession, name: str) -> str:
    """Run a ``jcmd`` diagnostic command inside the driver JVM and return its output."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = name
    # Py4J cannot access the MBean server's concrete class, so call it through its public interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    return invoke.invoke(mbean_server, arguments)
