"""The streaming jobs end in the same tables as the batch plans."""

from statefold.plans import logs as log_plans
from statefold.plans import state as state_plans
from statefold.streaming import jobs
from tests.conftest import data_dir


def _rows(df):
    return sorted((r.user_id, r.group_id, tuple(sorted((r.details or {}).items())), r.event_timestamp, r.name) for r in df.collect())


def test_stream_equals_batch(spark):
    base = data_dir("sf0.001")
    streamed = jobs.stream_user_state(spark, base)
    assert _rows(streamed) == _rows(state_plans.current_user_state(spark, base))


def test_stream_restart_changes_nothing(spark, scratch):
    base = data_dir("sf0.001")
    paths = jobs.StreamPaths(
        json_topic=(base, "event_topic.parquet"),
        typed_topic=(base, "event_schema_topic.parquet"),
        registry=f"{base}/schema_registry.parquet",
        prior_state=f"{base}/user_event_state.parquet",
        output=scratch,
    )
    jobs.start_state_stream(spark, paths, available_now=True).awaitTermination()
    first = _rows(jobs.final_state(spark, paths))
    rejects = sorted(map(tuple, jobs.final_rejects(spark, paths).drop("raw").collect()))
    jobs.start_state_stream(spark, paths, available_now=True).awaitTermination()
    assert _rows(jobs.final_state(spark, paths)) == first
    assert sorted(map(tuple, jobs.final_rejects(spark, paths).drop("raw").collect())) == rejects
    batch_rejects = sorted(map(tuple, state_plans.topic_rejects(spark, base).drop("raw").collect()))
    assert rejects == batch_rejects


def test_access_stream_equals_batch(spark):
    base = data_dir("sf0.001")
    streamed = jobs.stream_access_log(spark, base).drop("day")
    batch = log_plans.access_log_lines(spark, base)
    assert sorted(r.line for r in streamed.collect()) == sorted(r.line for r in batch.collect())


def test_tables_in_several_files_are_streamed_whole(spark, scratch):
    for name in ("event_topic", "event_schema_topic", "schema_registry", "user_event_state", "web_requests"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    lines = sorted(r.line for r in jobs.stream_access_log(spark, scratch).collect())
    assert lines == sorted(r.line for r in log_plans.access_log_lines(spark, scratch).collect())
    assert _rows(jobs.stream_user_state(spark, scratch)) == _rows(state_plans.current_user_state(spark, scratch))


def test_stream_over_several_batches_equals_batch(spark, scratch):
    """Topic files arriving in consecutive seq ranges, one run per arrival."""
    import os

    from pyspark.sql import functions as F

    base = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    json_dir, typed_dir = os.path.join(landing, "event"), os.path.join(landing, "event_schema")
    paths = jobs.StreamPaths(
        json_topic=(json_dir, "*.parquet"),
        typed_topic=(typed_dir, "*.parquet"),
        registry=f"{base}/schema_registry.parquet",
        prior_state=f"{base}/user_event_state.parquet",
        output=os.path.join(scratch, "out"),
    )
    json_rows = spark.read.parquet(f"{base}/event_topic.parquet")
    typed_rows = spark.read.parquet(f"{base}/event_schema_topic.parquet")
    lo, hi = json_rows.select(F.min("seq"), F.max("seq")).first()
    cuts = [lo - 1, lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi]
    for i in range(3):
        in_range = F.col("seq").between(cuts[i] + 1, cuts[i + 1])
        if i == 0:
            in_range = in_range | F.col("seq").isNull() | (F.col("seq") < lo)
        if i == 2:
            in_range = in_range | (F.col("seq") > hi)
        json_rows.where(in_range).coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, f"stage-j{i}"))
        typed_rows.where(in_range).coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, f"stage-t{i}"))
        os.makedirs(json_dir, exist_ok=True)
        os.makedirs(typed_dir, exist_ok=True)
        for stage, target in ((f"stage-j{i}", json_dir), (f"stage-t{i}", typed_dir)):
            for name in os.listdir(os.path.join(scratch, stage)):
                if name.endswith(".parquet"):
                    os.rename(os.path.join(scratch, stage, name), os.path.join(target, f"part-{i}-{name}"))
        jobs.start_state_stream(spark, paths, available_now=True).awaitTermination()
    assert _rows(jobs.final_state(spark, paths)) == _rows(state_plans.current_user_state(spark, base))
    streamed_rejects = sorted(map(tuple, jobs.final_rejects(spark, paths).drop("raw").collect()))
    assert streamed_rejects == sorted(map(tuple, state_plans.topic_rejects(spark, base).drop("raw").collect()))


def test_one_topic_alone(spark):
    from statefold.operators import fold
    from statefold.sources import tables

    base = data_dir("sf0.001")
    msgs, prior = state_plans.landed_messages(spark, base), tables.scan_state(spark, base)
    for stream, kept in ((jobs.typed_topic_to_state, (msgs.resets, msgs.updates.limit(0))), (jobs.json_topic_enrichment, (msgs.resets.limit(0), msgs.updates))):
        assert _rows(stream(spark, base)) == _rows(fold.fold(prior, *kept).state)


def test_batch_counts(spark):
    from statefold.sources import tables

    base = data_dir("sf0.001")
    counted = {r.topic: r.messages for r in jobs.nonempty_batch_counts(spark, base).collect()}
    assert counted == {"event": tables.read_json_topic(spark, base).count(), "event_schema": tables.read_typed_topic(spark, base).count()}
