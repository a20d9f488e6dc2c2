"""Utilities for reducing the memory footprint of long-running sessions."""

import ctypes
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, reflect


def trim_jvm_native_memory(spark: SparkSession) -> str | None:
    """Make the driver JVM release its freed native memory to the OS.

    Planning hundreds of queries keeps the JVM's compilers busy, and the C allocator retains the memory
    they free: hundreds of megabytes that count against a container's limit. Returns the JVM's
    report, or None if it does not support the command.
    """
    with suppress(Py4JError):
        mbean_name = spark._jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        mbean_server = (
            spark._jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        # The MBean server's implementation class is not public, so invoke the method through its interface.
        interface = spark._jvm.java.lang.Class.forName("javax.management.MBeanServer")
        invoke_method = next(
            method for method in interface.getMethods() if method.getName() == "invoke"
        )
        args = spark.sparkContext._gateway.new_array(spark._jvm.java.lang.Object, 4)
        args[0], args[1] = mbean_name, "systemTrimNativeHeap"
        return invoke_method.invoke(mbean_server, args)
    return None


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Trigger a full GC on the executors so that their JVMs release unused heap to the OS.

    Otherwise a heap that grew to its limit during a shuffle stays that size, leaving too little container
    memory for the Python workers of later steps. Runs one short task per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    spark.range(num_cores, numPartitions=num_cores).select(
        reflect(lit("java.lang.System"), lit("gc"))
    ).collect()


def release_worker_memory() -> None:
    """Release this Python process's freed memory to the OS. Workers are reused across tasks, stages and operators."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)
