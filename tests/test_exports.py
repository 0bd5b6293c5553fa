"""Test that stored monthly outputs are exported to text without sorting."""

from riskframe.plans.exports import export_months
from riskframe.plans.features import get_agent_claims_table
from riskframe.session import clone_session
from tests.builders import collect_rows, table


def get_spilled_bytes(spark, job_group):
    """Return the total bytes spilled to disk by a job group's completed stages."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty(120_000)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        sc.statusStore().lastStageAttempt(n) for job in jobs for n in job.stageIds
    ]
    assert stages
    return sum(stage.diskBytesSpilled() for stage in stages)


def test_export_does_not_spill_with_low_sort_spill_threshold(spark, tmp_path):
    months = [201901, 201902, 201903]
    rows = [(ym, agent, 1) for ym in months for agent in range(100)]
    claims_table = get_agent_claims_table(spark, f"{tmp_path}/store")
    claims_table.replace(
        table(spark, "ym int, agent_code long, claims long", rows), months
    )

    sc = spark.sparkContext
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf = sc._jsc.sc().conf().set(threshold_key, "20")
    sc.setLocalProperty("spark.jobGroup.id", "export")
    try:
        exported = export_months(
            spark, f"{tmp_path}/store", claims_table.name, months, f"{tmp_path}/text"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        conf.remove(threshold_key)
    assert get_spilled_bytes(spark, "export") == 0
    assert exported.spark is spark
    assert collect_rows(exported.read()) == dict.fromkeys(rows, 1)


def test_cloned_session_inherits_config_and_isolates_overrides(spark, configure):
    timezone_key = "spark.sql.session.timeZone"
    partitions_key = "spark.sql.shuffle.partitions"
    configure({timezone_key: "Asia/Tokyo", partitions_key: "5"})
    cloned = clone_session(spark, {partitions_key: "3"})
    assert (cloned.conf.get(timezone_key), cloned.conf.get(partitions_key)) == (
        "Asia/Tokyo",
        "3",
    )
    assert spark.conf.get(partitions_key) == "5"
