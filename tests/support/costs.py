"""Helpers for reading task metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


def _capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line) for line in Path(log_dir, "work").read_text().splitlines()
        ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its tasks read from files."""
    task_metrics = [
        event["Task Metrics"]
        for event in _capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
