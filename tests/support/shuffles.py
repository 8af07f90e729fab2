"""Count the shuffle records written by an action, using Spark's event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_shuffled_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as events:
        task_metrics = [
            event["Task Metrics"]
            for event in map(json.loads, events)
            if event.get("Task Metrics")
        ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )
