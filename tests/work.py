"""Capture Spark I/O and shuffle metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """A stage's completed task count and its input, shuffle read and output row counts.

    ``bytes_shuffled`` is the shuffle write size.
    """

    n_tasks: int
    rows_read: int
    rows_fetched: int
    rows_written: int
    bytes_shuffled: int


@dataclass
class ExecutionMetrics:
    stages: list[StageMetrics] = field(default_factory=list)

    @property
    def rows_read(self) -> int:
        return sum(stage.rows_read for stage in self.stages)

    @property
    def rows_written(self) -> int:
        return sum(stage.rows_written for stage in self.stages)

    @property
    def bytes_shuffled(self) -> int:
        return sum(stage.bytes_shuffled for stage in self.stages)


@contextmanager
def spark_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the stages that run inside the block, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    for stage_id in filter(
        get_stage_info, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        row_counts = (
            stage.inputRecords(),
            stage.shuffleReadRecords(),
            stage.outputRecords(),
        )
        metrics.stages.append(
            StageMetrics(
                stage.numCompleteTasks(), *row_counts, stage.shuffleWriteBytes()
            )
        )
