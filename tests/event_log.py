"""Collect per-task row metrics from the Spark event log."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4


@dataclass
class RowMetrics:
    """Total rows ``read`` and ``shuffled``, plus each operator's output row counts per task (``made``)."""

    read: int = 0
    shuffled: int = 0
    made: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))

    def largest_share(self, least_rows: int) -> float:
        """Return the largest single-task share of output among operators that emitted at least ``least_rows`` rows."""
        return max(
            max(task_counts) / sum(task_counts)
            for task_counts in self.made.values()
            if sum(task_counts) >= least_rows
        )


@contextmanager
def logged_work(spark, folder: Path) -> Iterator[RowMetrics]:
    """Log the block's Spark events to a new file in ``folder``. The yielded metrics are populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = f"events-{uuid4().hex}"
    metrics = RowMetrics()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics.read += event["Task Metrics"]["Input Metrics"]["Records Read"]
            metrics.shuffled += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            for accumulable in event["Task Info"]["Accumulables"]:
                if accumulable["Name"] in ("number of output rows", "records read"):
                    metrics.made[accumulable["ID"]].append(int(accumulable["Update"]))
