"""Helpers for counting shuffled and input rows from Spark task metrics."""

from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def task_metrics(spark):
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    sc = spark.sparkContext
    tag = str(uuid4())
    metrics = []
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 100_000)
        optional_metrics = (tasks.apply(n).taskMetrics() for n in range(tasks.size()))
        metrics.extend(
            option.get() for option in optional_metrics if option.isDefined()
        )
    assert metrics


def count_shuffled_rows(metrics):
    return sum(task.shuffleWriteMetrics().recordsWritten() for task in metrics)


def count_input_rows(metrics):
    return sum(task.inputMetrics().recordsRead() for task in metrics)
