"""Helpers for measuring the number of rows read by Spark tasks."""

from contextlib import contextmanager
from statistics import median


@contextmanager
def measured(spark):
    """Collect per-task input and shuffle read row counts for each stage run inside the block."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    stages = []
    yield stages
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        tasks = context.statusStore().taskList(stage_id, 0, 10_000)
        metrics = [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
        reads = [(task.inputMetrics(), task.shuffleReadMetrics()) for task in metrics]
        stages.append(
            [(scan.recordsRead(), shuffle.recordsRead()) for scan, shuffle in reads]
        )


def rows_scanned(stages: list) -> int:
    """Return the total number of rows read from files."""
    return sum(scanned for tasks in stages for scanned, _ in tasks)


def rows_shuffled(stages: list) -> int:
    """Return the total number of rows read from shuffles."""
    return sum(shuffled for tasks in stages for _, shuffled in tasks)


def assert_no_shuffle_skew(stages: list, negligible_rows: int = 1000) -> None:
    """Assert that no task reads more than three times its stage's median shuffle row count.

    Tasks that read at most `negligible_rows` shuffle rows are exempt.
    """
    for tasks in filter(None, stages):
        row_counts = [rows for _, rows in tasks]
        assert max(row_counts) <= max(
            3 * median(row_counts), negligible_rows
        ), row_counts
