"""Collect Spark task metrics for the jobs run inside a ``with`` block."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple


class TaskMetrics(NamedTuple):
    stage: int
    rows_read: int
    rows_written: int
    peak_memory: int
    rows_fetched: int


@contextmanager
def finished_tasks(spark) -> Iterator[list[TaskMetrics]]:
    """Yield a list that is populated with task metrics when the block exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    tasks = []
    sc.addJobTag(tag)
    try:
        yield tasks
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        task_list = jvm_sc.statusStore().taskList(stage_id, 0, 1 << 20)
        for metrics in (
            task_list.apply(index).taskMetrics().get()
            for index in range(task_list.size())
        ):
            row_counts = (
                metrics.inputMetrics().recordsRead(),
                metrics.outputMetrics().recordsWritten(),
            )
            tasks.append(
                TaskMetrics(
                    stage_id,
                    *row_counts,
                    metrics.peakExecutionMemory(),
                    metrics.shuffleReadMetrics().recordsRead(),
                )
            )


def find_stages_by_metric(
    tasks: list[TaskMetrics], metric: str, total: int
) -> list[list[TaskMetrics]]:
    """Return the tasks of each stage where ``metric`` sums to ``total``, in stage order. Fails if no stage matches."""
    stages = (
        [task for task in tasks if task.stage == stage_id]
        for stage_id in sorted({task.stage for task in tasks})
    )
    matching_stages = [
        stage_tasks
        for stage_tasks in stages
        if sum(getattr(task, metric) for task in stage_tasks) == total
    ]
    assert matching_stages, f"no stage has {total} {metric}"
    return matching_stages


def peak_write_memory(tasks: list[TaskMetrics], row_count: int) -> int:
    """Return the peak execution memory of any task in the stages that wrote ``row_count`` rows."""
    return max(
        task.peak_memory
        for stage in find_stages_by_metric(tasks, "rows_written", row_count)
        for task in stage
    )
