"""Test helpers for tracking Spark jobs and shuffle metrics."""

import uuid
from contextlib import contextmanager


@contextmanager
def jobs_run(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group_id)


def get_shuffle_write_bytes(spark):
    """Return the cumulative shuffle bytes written by the executor of a local-mode session."""
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()
