"""The operators give the same rows when shuffle output is lost while they run."""

from __future__ import annotations

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

from filingflow.llm import queries
from filingflow.session import configured, apply_default_settings

# Those that number rows, write files or read one shuffle twice, so that a retry could go wrong.
QUERIES = [
    queries.deduplicated_lines,
    queries.deduplicated_substrings,
    queries.jaccard_components,
    queries.formatted_chats,
    queries.mixed_documents,
    queries.archived_pages,
]
NUM_EXECUTOR_LOSSES = 12

# Stages have many tasks, so that a loss finds some of them finished and others not begun.
MANY_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def simulate_executor_loss(spark):
    """What Spark does on the loss of an executor, here the only one."""
    environment = spark.sparkContext._jsc.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())


def count_retried_stages(spark, group):
    status = spark.sparkContext.statusTracker()
    jobs = filter(None, map(status.getJobInfo, status.getJobIdsForGroup(group)))
    stages = filter(
        None, (status.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    return sum(stage.currentAttemptId > 0 for stage in stages)


def test_lost_shuffle_output_changes_no_result(spark, sample_folder):
    def run(query):
        spark.sparkContext.setJobGroup(query.__name__, "recovery")
        session = apply_default_settings(spark.newSession())
        with configured(session, MANY_TASKS_CONF):
            return Counter(map(repr, query(session, sample_folder).collect()))

    with ThreadPoolExecutor(len(QUERIES)) as pool:
        started = time.monotonic()
        expected = list(pool.map(run, QUERIES))
        pause = (time.monotonic() - started) / NUM_EXECUTOR_LOSSES
        disturbed = [pool.submit(run, query) for query in QUERIES]
        for _ in range(NUM_EXECUTOR_LOSSES):
            if wait(disturbed, pause).not_done:
                simulate_executor_loss(spark)

    for query, undisturbed, result in zip(QUERIES, expected, disturbed):
        assert result.result() == undisturbed, query.__name__
    assert any(count_retried_stages(spark, query.__name__) for query in QUERIES)
