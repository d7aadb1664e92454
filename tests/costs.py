"""Collect stage metrics for the Spark jobs run by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Total rows read and shuffled, and the highest peak execution memory of any write stage (bytes, summed over tasks)."""

    read_rows: int = 0
    shuffled_rows: int = 0
    write_memory: int = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield a ``StageMetrics`` that is populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = StageMetrics()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    ]
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long-running sessions evict skipped stages immediately. They do no work, and every job runs at least one stage.
        with suppress(Py4JJavaError):
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))
    assert len(stages) >= len(jobs) > 0
    for stage in stages:
        metrics.read_rows += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        if stage.outputRecords():
            metrics.write_memory = max(
                metrics.write_memory, stage.peakExecutionMemory()
            )
