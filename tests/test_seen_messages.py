"""The index of landed messages over several runs, and against the batch rule. The small rows are made up."""

import datetime as dt

from statefold import config
from statefold.operators import copies
from statefold.sources import tables
from statefold.streaming import seen_messages
from tests.conftest import data_dir

START = dt.datetime(2026, 3, 2)


def _land(spark, folder, topic, rows):
    """Append (seq, partition, offset, second of landing) rows to a topic folder."""
    records = [(seq, None, b"", topic, part, offset, START + dt.timedelta(seconds=at), 0) for seq, part, offset, at in rows]
    spark.createDataFrame(records, config.TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_index_over_several_runs(spark, scratch):
    json_topic, typed_topic = (f"{scratch}/json", "*.parquet"), (f"{scratch}/typed", "*.parquet")

    def run():
        seen_messages.start_message_index(
            spark, json_topic, typed_topic, f"{scratch}/index", f"{scratch}/checkpoint", width=10, available_now=True
        ).awaitTermination()
        rows = seen_messages.read_index(spark, f"{scratch}/index").collect()
        return sorted((r.topic, r.seq, r.partition, r.offset, r.seq_range) for r in rows)

    _land(spark, json_topic[0], "event", [(5, 0, 1, 50), (5, 0, 2, 60), (25, 1, 1, 70), (None, 0, 3, 1)])
    _land(spark, typed_topic[0], "event_schema", [(5, 0, 1, 50), (-1, 0, 2, 50)])
    first = [("event", 5, 0, 1, 0), ("event", 25, 1, 1, 2), ("event_schema", -1, 0, 2, -1), ("event_schema", 5, 0, 1, 0)]
    assert run() == first
    # seq 5 turns up with an earlier landing, seq 25 with a later one
    _land(spark, json_topic[0], "event", [(5, 3, 9, 40), (25, 0, 9, 80), (26, 0, 10, 80)])
    second = [("event", 5, 3, 9, 0), ("event", 25, 1, 1, 2), ("event", 26, 0, 10, 2), *first[2:]]
    assert run() == second
    assert run() == second
    written = seen_messages.open_index(spark, f"{scratch}/index").read("seen").where("topic = 'event'").groupBy("seq").count().collect()
    assert {r["seq"]: r["count"] for r in written} == {5: 2, 25: 1, 26: 1}


def test_index_equals_first_landings(spark):
    base = data_dir("odd")
    columns = ["topic", "seq", "partition", "offset", "timestamp"]
    topics = tables.read_json_topic(spark, base).unionByName(tables.read_typed_topic(spark, base))
    expected = copies.first_landings(topics).where("seq is not null").select(*columns)
    got = seen_messages.seen_message_index(spark, base)
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(map(tuple, expected.collect()))
