"""Batch jobs write complete, re-runnable outputs."""

import datetime as dt
import os

from statefold.plans import jobs
from statefold.plans import state as state_plans
from statefold.sources import sinks
from tests.conftest import data_dir


def _rows(df):
    return sorted((r.user_id, r.group_id, tuple(sorted((r.details or {}).items())), r.event_timestamp, r.name) for r in df.collect())


def test_fold_job_publishes_state_and_rejects(spark, scratch):
    base = data_dir("sf0.001")
    jobs.fold_topics_job(spark, base, scratch)
    published = sinks.read_published(spark, os.path.join(scratch, "user_event_state"))
    assert _rows(published) == _rows(state_plans.current_user_state(spark, base))
    rejects = sinks.read_published(spark, os.path.join(scratch, "rejects"))
    assert rejects.count() == state_plans.topic_rejects(spark, base).count()


def test_upsert_is_idempotent(spark, scratch):
    base = data_dir("sf0.001")
    jobs.upsert_enriched_job(spark, base, scratch)
    first = _rows(sinks.read_published(spark, os.path.join(scratch, "user_event_state")))
    jobs.upsert_enriched_job(spark, base, scratch)
    assert _rows(sinks.read_published(spark, os.path.join(scratch, "user_event_state"))) == first


def test_cluster_state_orders_rows(spark, scratch):
    base = data_dir("sf0.001")
    jobs.cluster_state_job(spark, base, scratch)
    keys = [(r.user_id, r.group_id) for r in sinks.read_published(spark, os.path.join(scratch, "user_event_state")).collect()]
    assert keys == sorted(keys)


def test_a_join_on_the_user_leaves_the_bucketed_state_where_it_is(spark, scratch):
    base = data_dir("sf0.001")
    jobs.bucket_state_job(spark, base, scratch, "clustered_state", buckets=5)
    jobs.bucket_state_job(spark, base, scratch, "clustered_state", buckets=4)
    state, stored = spark.table("clustered_state"), state_plans.tables.scan_state(spark, base)
    assert _rows(state) == _rows(stored)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        users = stored.select("user_id").distinct().repartition(4, "user_id")
        plan = users.join(state, "user_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE clustered_state")
    assert "Join" in plan and not any("Exchange" in above for above in plan.split("clustered_state")[0].splitlines()[-4:])


def test_log_sinks_show_32_days(spark, scratch):
    """40 made-up days over two runs; the second run brings the last 15 and writes one day again."""
    start = dt.datetime(2026, 3, 2, 12)
    schema = "ts timestamp, logger string, process int, thread long, filename string, func string, lineno int, level string, message string"

    def run(days):
        rows = [(start + dt.timedelta(days=d), "app", 1, 1, "f", "g", 1, "ERROR" if d % 2 else "INFO", f"day {d}") for d in days]
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in-{days[0]}/app_log.parquet")
        jobs.log_sinks_job(spark, f"{scratch}/in-{days[0]}", f"{scratch}/out")
        found = {}
        for r in jobs.read_log_sinks(spark, f"{scratch}/out").collect():
            found.setdefault(r.sink, []).append(int(r.message.split()[1]))
        return {sink: sorted(days) for sink, days in found.items()}

    assert run(range(0, 26)) == {"info": list(range(26)), "error": list(range(1, 26, 2))}
    assert run(range(25, 40)) == {"info": list(range(8, 40)), "error": list(range(1, 40, 2))}
