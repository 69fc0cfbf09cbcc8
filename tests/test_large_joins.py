"""Joins whose two sides grow with the messages are merged, since a broadcast side has to fit into the driver.

All messages and state rows are made up.
"""

import datetime as dt

import pytest

from statefold import config
from statefold.operators import change_log, delivery, fold
from statefold.plans import topics

START = dt.datetime(2026, 3, 2)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def state(spark):
    return spark.createDataFrame([(1, 1, {"a": "b"}, START, "add")], config.STATE_SCHEMA)


def test_an_upsert_broadcasts_neither_batch_nor_state(spark, scratch, state):
    state.write.parquet(f"{scratch}/user_event_state.parquet")
    said = b'{"userId": 1, "eventName": "view", "groupId": 1, "details": {"a": "c", "d": "e"}}'
    spark.createDataFrame([(5, b"1", said, config.JSON_TOPIC, 0, 0, START, 0)], config.TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/event_topic.parquet")
    joined = topics.join_events_to_state(spark, scratch)
    assert "SortMergeJoin" in plan(joined) and "Broadcast" not in plan(joined)
    (row,) = topics.sink_upsert_state(spark, scratch).collect()
    assert (row.name, row.details) == ("view", {"a": "b", "d": "e"})


def test_updates_meet_their_keys_in_a_merge_join(spark, state):
    updates = spark.createDataFrame(
        [(5, 1, 1, "view", START, {"d": "e"}, config.JSON_TOPIC)], "seq long, user_id int, group_id int, name string, clock timestamp, details map<string,string>, topic string"
    )
    resets = updates.drop("details", "topic").where("false")
    keys = fold.births(fold.key_history(state, resets)).localCheckpoint()
    routed = fold.route_updates(updates, keys)
    (join,) = [line for line in plan(routed).splitlines() if "Join" in line and "_salt" in line]
    assert "SortMergeJoin" in join
    written = change_log.writes(state, resets, updates).localCheckpoint()
    assert "Broadcast" not in plan(change_log.change_log(state, written))


def test_deliveries_meet_their_requests_in_a_merge_join(spark, scratch):
    sent = spark.createDataFrame([(5, config.JSON_TOPIC), (6, config.JSON_TOPIC)], "seq long, topic string")
    sent.write.parquet(f"{scratch}/sent")
    sent = spark.read.parquet(f"{scratch}/sent")
    landed = spark.createDataFrame([(5, b"1", b"{}", config.JSON_TOPIC, 0, 0, START, 0)], config.TOPIC_RECORD_SCHEMA)
    report = delivery.delivery_report(sent, landed, landed.where("false"), config.JSON_TOPIC, config.TYPED_TOPIC)
    delivered = report.where("status = 'delivered'")
    assert "SortMergeJoin" in plan(delivered) and "Broadcast" not in plan(delivered)
    assert sorted((r.seq, r.status) for r in report.collect()) == [(5, "delivered"), (6, "failed")]
