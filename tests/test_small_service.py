"""Queries over a small service whose requests and expected results are made up and written by hand."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from statefold import config
from statefold.plans import jobs, logs, requests, state, topics
from statefold.sources import sinks
from statefold.streaming import jobs as streams

MONDAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
UNSENT, LOST = 4, 5


def at(day, hour, minute, second=0):
    return MONDAY + dt.timedelta(days=day, hours=hour, minutes=minute, seconds=second)


REQUESTS = [
    (1, at(0, 10, 0), 2, "add", None),
    (2, at(0, 10, 10), 1, "view", '{"details":{"a":"new","b":"x"}}'),
    (3, at(0, 10, 40), 3, "view", '{"details":{"c":"y"}}'),
    (UNSENT, at(0, 10, 40), 1, "view", None),
    (LOST, at(0, 11, 0), 2, "click", '{"details":{"d":"z"}}'),
    (6, at(7, 0, 10), 3, "add", None),
    (7, at(7, 0, 20), 2, "click", '{"details":{"e":"w"}}'),
    (8, at(0, 23, 50), 1, "view", '{"details":5}'),
    (9, at(1, 0, 5), 1, "leave", '{"details":{}}'),
]
STORED = (1, 1, {"created_at": "2026-02-01 00:00:00", "a": "old"}, at(-29, 0, 0), "add")


@pytest.fixture(scope="module")
def service(spark):
    """The tables after every message but one has landed a second after its request, and one twice."""
    base = tempfile.mkdtemp(prefix="statefold-service-")
    save = lambda df, name: df.write.parquet(f"{base}/{name}.parquet")
    rows = [
        (seq, ts, ts, "POST", f"/user/{user}/event/{name}", None, None, None, None, None, 204, body) for seq, ts, user, name, body in REQUESTS
    ]
    save(spark.createDataFrame(rows, config.WEB_REQUEST_SCHEMA), "web_requests")
    save(spark.createDataFrame([(config.PRODUCER_SCHEMA_ID, config.TYPED_SUBJECT)], "schema_id int, subject string"), "schema_registry")
    save(spark.createDataFrame([STORED], config.STATE_SCHEMA), "user_event_state")
    catalog = [("event", "simple", None), ("event_schema", "avro", "earliest"), ("event_audit", "protobuf", None), ("quiet", "simple", None)]
    save(spark.createDataFrame(catalog, "topic string, type string, auto_offset_reset string"), "topic_catalog")
    sent = requests.routed(spark, base).where(F.col("value").isNotNull() & (F.col("seq") != LOST))
    landed = sent.select(
        "seq", "key", "value", "topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        (F.col("ts") + F.expr("interval 1 second")).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    again = landed.where("seq = 2").withColumn("offset", F.lit(100).cast("long")).withColumn("timestamp", F.lit(at(2, 0, 0)))
    save(landed.where(F.col("topic") == config.JSON_TOPIC).union(again), "event_topic")
    save(landed.where(F.col("topic") == config.TYPED_TOPIC), "event_schema_topic")
    return base


def rows(df, *columns):
    """Sorted rows as tuples, times in UTC."""
    found = (df.select(*columns) if columns else df).collect()
    plain = lambda v: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v
    return sorted((tuple(plain(v) for v in r) for r in found), key=repr)


def test_delivery(spark, service):
    found = {r.seq: (r.status, r.partition, r.landed_at and r.landed_at.astimezone(dt.timezone.utc)) for r in requests.delivery_report(spark, service).collect()}
    assert set(found) == {1, 2, 3, 5, 6, 7, 8, 9}
    assert found[LOST] == ("failed", None, None)
    assert found[2] == ("delivered", 0, at(0, 10, 10, 1))
    day = MONDAY.date()
    assert rows(requests.delivery_summary(spark, service)) == sorted([
        ("event", day, 4, 3, 1, 1),
        ("event", day + dt.timedelta(1), 1, 1, 0, 0),
        ("event", day + dt.timedelta(7), 1, 1, 0, 0),
        ("event_schema", day, 1, 1, 0, 0),
        ("event_schema", day + dt.timedelta(7), 1, 1, 0, 0),
    ], key=repr)


def test_request_outcomes(spark, service):
    assert rows(requests.request_outcomes(spark, service), "request_seq", "topic", "outcome", "reason") == [
        (1, "event_schema", "applied", None),
        (2, "event", "applied", None),
        (3, "event", "rejected", "unknown_user"),
        (4, None, "unsent", "no_body"),
        (5, "event", "undelivered", None),
        (6, "event_schema", "applied", None),
        (7, "event", "applied", None),
        (8, "event", "rejected", "bad_details"),
        (9, "event", "applied", None),
    ]


def test_sessions_end_after_a_pause_and_run_over_midnight(spark, service):
    assert rows(requests.user_sessions(spark, service)) == sorted([
        (1, at(0, 10, 10), at(0, 10, 40), 2, "view", "view"),
        (1, at(0, 23, 50), at(1, 0, 5), 2, "view", "leave"),
        (2, at(0, 10, 0), at(0, 10, 0), 1, "add", "add"),
        (2, at(0, 11, 0), at(0, 11, 0), 1, "click", "click"),
        (2, at(7, 0, 20), at(7, 0, 20), 1, "click", "click"),
        (3, at(0, 10, 40), at(0, 10, 40), 1, "view", "view"),
        (3, at(7, 0, 10), at(7, 0, 10), 1, "add", "add"),
    ], key=repr)


def test_states(spark, service):
    made = lambda text: {"created_at": text}
    first = (1, 1, STORED[2] | {"b": "x"}, at(1, 0, 5, 1), "leave")
    second = (2, 0, made("2026-03-02 10:00:01") | {"e": "w"}, at(7, 0, 20, 1), "click")
    third = made("2026-03-09 00:10:01")
    assert [r[:2] + r[3:] for r in rows(state.current_user_state(spark, service))] == [r[:2] + r[3:] for r in (first, second, (3, 1, third, at(7, 0, 10, 1), "add"))]
    by_user = {r[0]: r for r in rows(state.replay_unknown_users(spark, service))}
    assert by_user == {1: first, 2: second, 3: (3, 1, third | {"c": "y"}, at(0, 10, 40, 1), "view")}
    assert rows(topics.unknown_user_recoverable(spark, service)) == [(3, 3, 6, 3)]
    assert rows(topics.state_changes_since_snapshot(spark, service)) == [(1, 1, "changed", 1, 0), (2, 0, "created", 0, 0), (3, 1, "created", 0, 0)]


def test_single_batch_enrichment(spark, service):
    assert rows(topics.join_events_to_state(spark, service), "seq", "stored_group_id") == [(2, 1), (3, None), (7, None), (9, 1)]
    assert rows(topics.sink_upsert_state(spark, service)) == [(1, 1, STORED[2], at(1, 0, 5, 1), "leave")]


def test_activity(spark, service):
    day = MONDAY.date()
    week = day + dt.timedelta(7)
    assert rows(topics.daily_active_users(spark, service)) == [(day, 2, 1, 1), (day + dt.timedelta(1), 1, 0, 1), (week, 2, 1, 1)]
    assert rows(topics.weekly_retention(spark, service)) == [(day, 0, 2, 1.0), (day, 1, 1, 0.5), (week, 0, 1, 1.0)]
    assert rows(topics.top_event_users(spark, service)) == [(1, 1, 2, 0.4), (2, 2, 2, 0.4), (3, 3, 1, 0.2)]


CREATED = {2: {"created_at": "2026-03-02 10:00:01"}, 3: {"created_at": "2026-03-09 00:10:01"}}
RESETS = [(2, 0, CREATED[2], at(0, 10, 0, 1), "add", 1), (3, 1, CREATED[3], at(7, 0, 10, 1), "add", 6)]
UPDATES = [
    (1, 1, {"a": "new", "b": "x"}, at(0, 10, 10, 1), "view", 2),
    (1, 1, {}, at(1, 0, 5, 1), "leave", 9),
    (2, 0, {"e": "w"}, at(7, 0, 20, 1), "click", 7),
    (3, 1, {"c": "y"}, at(0, 10, 40, 1), "view", 3),
]


def test_rows_of_decoded_messages(spark, service):
    in_order = lambda expected: sorted(expected, key=repr)
    assert rows(topics.source_typed_topic(spark, service)) == [
        ("event_schema", 0, 1, 1, at(0, 10, 0, 1), 1, "add", 0, 2), ("event_schema", 0, 6, 6, at(7, 0, 10, 1), 1, "add", 1, 3)
    ]
    assert rows(topics.creation_rows(spark, service)) == RESETS
    assert rows(topics.enrichment_rows(spark, service)) == in_order(UPDATES)
    assert rows(topics.conform_to_state(spark, service)) == in_order(r[:5] for r in RESETS + UPDATES)
    assert rows(topics.distinct_batch_users(spark, service)) == [(1,), (2,), (3,)]
    assert rows(topics.state_for_batch(spark, service)) == [STORED]
    assert rows(topics.project_enriched(spark, service), "user_id", "group_id", "details", "name", "seq") == in_order(
        [(1, 1, STORED[2] | {"b": "x"}, "view", 2), (1, 1, STORED[2], "leave", 9), (2, None, None, "click", 7), (3, None, None, "view", 3)]
    )


def test_the_last_write_of_a_key_stays(spark, service, scratch):
    typed = spark.read.parquet(f"{service}/event_schema_topic.parquet")
    again = typed.where("seq = 6").withColumns({"seq": F.lit(4).cast("long"), "offset": F.lit(50).cast("long"), "timestamp": F.lit(at(8, 0, 0))})
    typed.unionByName(again).write.parquet(f"{scratch}/event_schema_topic.parquet")
    spark.read.parquet(f"{service}/schema_registry.parquet").write.parquet(f"{scratch}/schema_registry.parquet")
    assert rows(topics.creation_rows(spark, scratch), "seq") == [(1,), (4,), (6,)]
    assert rows(topics.latest_per_key(spark, scratch)) == RESETS


def test_topics_by_the_catalog(spark, service):
    raw = topics.source_configured_topic(spark, service, "event")
    assert rows(raw, "seq", "offset", "user_id") == [(2, 100, None), (2, 2, None), (3, 3, None), (7, 7, None), (8, 8, None), (9, 9, None)]
    assert rows(topics.source_configured_topic(spark, service, "event_schema"), "seq", "event_name", "user_id") == [(1, "add", 2), (6, "add", 3)]
    assert rows(topics.source_configured_topic(spark, service, "quiet")) == []
    for name in ("event_audit", "unheard_of"):
        with pytest.raises(ValueError):
            topics.source_configured_topic(spark, service, name)
    size = lambda good: good.select("seq", F.octet_length("value").alias("n"))
    assert rows(streams.apply_message_handler(spark, service, "event", size)) == rows(raw.select("seq", F.octet_length("value")))
    assert rows(streams.apply_message_handler(spark, service), "seq", "value_text")[2] == (3, '{"userId":3,"eventName":"view","groupId":1,"details":{"c":"y"}}')


def test_state_as_text_and_from_requests(spark, service):
    ms = lambda t: int(t.timestamp() * 1000)
    assert rows(state.user_state_flat(spark, service)) == [
        (1, 1, "a=old;b=x;created_at=2026-02-01 00:00:00", ms(at(1, 0, 5, 1)), "leave"),
        (2, 0, "created_at=2026-03-02 10:00:01;e=w", ms(at(7, 0, 20, 1)), "click"),
        (3, 1, "created_at=2026-03-09 00:10:01", ms(at(7, 0, 10, 1)), "add"),
    ]
    assert rows(requests.unsent_requests(spark, service)) == [(UNSENT, 1, "view", "no_body")]
    by_user = {r[0]: r[1:] for r in rows(requests.state_from_requests(spark, service))}
    assert by_user == {
        1: (1, STORED[2] | {"b": "x"}, at(1, 0, 5), "leave"),
        2: (0, {"created_at": "2026-03-02 10:00:00", "d": "z", "e": "w"}, at(7, 0, 20), "click"),
        3: (1, {"created_at": "2026-03-09 00:10:00"}, at(7, 0, 10), "add"),
    }


def test_monitoring(spark, service):
    day = lambda n: MONDAY.date() + dt.timedelta(n)
    assert rows(topics.approx_daily_active_users(spark, service)) == rows(topics.daily_active_users(spark, service))
    assert rows(topics.detail_key_usage(spark, service)) == [("a", 1, 1), ("b", 1, 1), ("created_at", 3, 3), ("e", 1, 1)]
    assert rows(topics.reject_summary(spark, service)) == [(day(0), "event", "bad_details", 1), (day(0), "event", "unknown_user", 1)]
    assert rows(logs.access_status_summary(spark, service)) == [(day(0), "", 204, 6, 0.0, 0.0), (day(1), "", 204, 1, 0.0, 0.0), (day(7), "", 204, 2, 0.0, 0.0)]
    assert rows(logs.request_duration_quantiles(spark, service)) == [(day(0), 204, 6, *[0.0] * 4), (day(1), 204, 1, *[0.0] * 4), (day(7), 204, 2, *[0.0] * 4)]
    assert rows(requests.delivery_latency_quantiles(spark, service)) == [
        *[("event", day(d), n, 1.0, 1.0, 1.0) for d, n in ((0, 3), (1, 1), (7, 1))], *[("event_schema", day(d), 1, 1.0, 1.0, 1.0) for d in (0, 7)]
    ]


def test_state_audit(spark, scratch):
    odd = [(1, 0, None, None, None), (2, 0, {}, at(0, 0, 0), "add"), (3, 1, {"created_at": "2026-02-10T14:44:27Z"}, at(0, 0, 0) + dt.timedelta(microseconds=5), "add"), STORED]
    spark.createDataFrame(odd, config.STATE_SCHEMA).write.parquet(f"{scratch}/user_event_state.parquet")
    assert rows(topics.state_table_audit(spark, scratch)) == [
        *[(1, 0, c) for c in ("group_not_parity", "null_details", "null_event_timestamp", "null_name")],
        (2, 0, "no_created_at"), (3, 1, "bad_created_at"), (3, 1, "sub_millisecond"),
    ]


def test_replay_leaves_other_rejects(spark, service, scratch):
    jobs.replay_unknown_users_job(spark, service, scratch)
    assert rows(sinks.read_published(spark, f"{scratch}/rejects"), "seq", "reason") == [(8, "bad_details")]


def test_snapshot_and_later_batches_equal_all_batches(spark, scratch):
    schema = "batch_id long, user_id long, group_id long, details map<string,string>, event_timestamp timestamp, name string"
    save = lambda values, kind, name: spark.createDataFrame(values, kind).write.mode("append").parquet(f"{scratch}/{name}.parquet")
    save([(0, 1, 1, {"a": "b"}, MONDAY, "add"), (0, 2, 0, {}, MONDAY, "add"), (1, 1, 1, None, None, None), (2, 2, 0, {}, MONDAY, "torn")], schema, "state_batches")
    save([(0, MONDAY), (1, MONDAY)], "batch_id long, committed_at timestamp", "state_commits")
    assert rows(state.state_compaction(spark, scratch), "user_id", "name", "batch_id") == [(1, None, 1), (2, "add", 0)]
    jobs.compact_state_job(spark, scratch, f"{scratch}/out")
    save([(3, 1, 1, {}, MONDAY, "later")], schema, "state_batches")
    save([(3, MONDAY)], "batch_id long, committed_at timestamp", "state_commits")
    whole = rows(state.state_compaction(spark, scratch), "user_id", "name", "batch_id")
    assert whole == [(1, "later", 3), (2, "add", 0)]
    assert rows(jobs.read_compacted_state(spark, scratch, f"{scratch}/out"), "user_id", "name", "batch_id") == whole


def test_resent_messages_land_once(spark, service):
    """Last, as it adds to the tables."""
    assert rows(requests.resend_failed_messages(spark, service), "seq", "topic") == [(LOST, "event")]
    jobs.resend_failed_job(spark, service)
    assert rows(requests.resend_failed_messages(spark, service)) == []
    assert requests.dedupe_topic_messages(spark, service).where(F.col("seq") == LOST).count() == 1
