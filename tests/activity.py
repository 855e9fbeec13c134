"""Capture job metrics and query plans for a block of code from Spark's in-memory status store."""

import uuid
from contextlib import contextmanager


class JobMetrics:
    """Metrics and query plans for the Spark jobs in one job group."""

    def __init__(self, spark):
        self.spark, self.name = spark, uuid.uuid4().hex

    @property
    def plans(self):
        """The physical plans of all actions, including writes and checkpoints."""
        executions = self._listed(
            self.spark._jsparkSession.sharedState().statusStore().executionsList()
        )
        return [
            execution.physicalPlanDescription()
            for execution in executions
            if execution.description() == self.name
        ]

    @property
    def rows_read(self):
        return sum(stage.inputRecords() for stage in self._stages())

    @property
    def rows_shuffled(self):
        return sum(stage.shuffleWriteRecords() for stage in self._stages())

    @property
    def bytes_shuffled(self):
        return sum(stage.shuffleWriteBytes() for stage in self._stages())

    def _stages(self):
        sc = self.spark.sparkContext
        tracker = sc.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(self.name)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return [
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]

    def _listed(self, scala_seq):
        return self.spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq)


@contextmanager
def watching(spark):
    """Yield :class:`JobMetrics` for jobs run by this thread and its child threads. Read them after the block exits."""
    metrics = JobMetrics(spark)
    sc = spark.sparkContext
    sc.setJobGroup(metrics.name, metrics.name)
    try:
        yield metrics
    finally:
        for key in ("spark.jobGroup.id", "spark.job.description"):
            sc.setLocalProperty(key, None)
        sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
