"""Collect execution metrics for a block of Spark jobs from an event log."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Per-task metrics and per-query physical plans."""

    tasks: list[dict] = field(default_factory=list)
    plans: list[str] = field(default_factory=list)

    @property
    def shuffled_rows(self) -> int:
        """Total number of shuffle records written."""
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self.tasks
        )

    @property
    def written_bytes(self) -> int:
        """Total number of bytes written to output files."""
        return sum(task["Output Metrics"]["Bytes Written"] for task in self.tasks)

    def memory_of_scans(self, min_rows: int) -> int:
        """Return the highest peak execution memory among tasks that read at least ``min_rows`` input rows."""
        scan_tasks = [
            task
            for task in self.tasks
            if task["Input Metrics"]["Records Read"] >= min_rows
        ]
        return max(task["Peak Execution Memory"] for task in scan_tasks)

    def sorts_to_publish(self, table_name: str) -> bool:
        """Return whether the plan of the query that published ``table_name`` contains a sort."""
        (plan,) = [
            plan
            for plan in self.plans
            if re.search(rf"/_drafts/\w+-{table_name}\b", plan)
        ]
        return ") Sort" in plan


@contextmanager
def recorded_costs(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Yield metrics that are populated when the block exits. The event log is written to ``folder``, which must be empty."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_dir_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if "Task Metrics" in event:
            metrics.tasks.append(event["Task Metrics"])
        elif event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["physicalPlanDescription"])
