"""Publishing requests and handling messages over several runs. All requests and messages are made up."""

import datetime as dt
import os

import pytest

from statefold import config
from statefold.plans import requests
from statefold.streaming import topics

START = dt.datetime(2026, 3, 2)


def land_requests(spark, folder, seqs):
    """A request of every fifth seq has no body and gives no message."""
    name = lambda n: "add" if n % 4 == 0 else "view"
    rows = [
        (n, START, START, "POST", f"/user/{n % 7}/event/{name(n)}", None, None, None, None, None, 204, None if n % 5 == 0 else '{"details":{}}') for n in seqs
    ]
    spark.createDataFrame(rows, config.WEB_REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/web_requests.parquet")


def test_offsets_continue_over_runs(spark, scratch):
    out, source = f"{scratch}/out", f"{scratch}/web_requests.parquet"
    published, order = {}, []
    for seqs in (range(60, 100), range(0, 70), range(200_000, 200_020)):
        land_requests(spark, scratch, seqs)
        for _ in range(2):  # the second run finds nothing new
            topics.start_publishing(spark, source, "*.parquet", out, f"{out}/_checkpoint", 3, available_now=True).awaitTermination()
        found = {(r.topic, r.seq): r for r in topics.read_published_topics(spark, out).collect()}
        assert all(found[k] == r for k, r in published.items())
        order += sorted(set(found) - set(published), key=lambda k: k[1])
        places = {}
        for k in order:
            places.setdefault((k[0], found[k].partition), []).append(found[k].offset)
        assert all(offsets == list(range(len(offsets))) for offsets in places.values())
        published = found
    want = {(r.topic, r.seq): (r.key, r.value) for r in requests.requests_to_topics(spark, scratch).collect()}
    assert {k: (r.key, r.value) for k, r in published.items()} == want
    unsent = topics.open_published(spark, out).read("unsent").select("request_seq", "reason").collect()
    assert sorted(map(tuple, unsent)) == sorted((r.request_seq, r.reason) for r in requests.unsent_requests(spark, scratch).collect())
    users = [{r.partition for r in published.values() if r.key == str(u).encode()} for u in range(7)]
    assert all(len(p) == 1 for p in users)


def test_no_finished_batch_is_handled_again(spark, scratch):
    """The handler notes every call in a file of the test; it fails while another file is there."""
    calls, broken, source = f"{scratch}/calls", f"{scratch}/broken", f"{scratch}/event"

    def handler(value):
        if value == b"9" and os.path.exists(broken):
            raise RuntimeError("made to fail")
        with open(calls, "a") as file:
            file.write(f"{value}\n")

    def land(places):
        rows = [(None, None, None if o == 3 else str(o).encode(), config.JSON_TOPIC, p, o, START, 0) for p, o in places]
        spark.createDataFrame(rows, config.TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def run():
        start = lambda: topics.start_message_handler(spark, (source, "*.parquet"), handler, f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
        start().awaitTermination()
        return open(calls).read().split()

    land([(0, 2), (0, 1), (0, 3), (0, 1)])
    assert run() == ["b'1'", "b'2'", "None"]
    land([(0, 3), (0, 7), (0, 9), (1, 8)])
    open(broken, "w").close()
    with pytest.raises(Exception, match="made to fail"):
        run()
    os.remove(broken)
    assert sorted(run()[-3:]) == ["b'7'", "b'8'", "b'9'"]
    done = run()
    assert done.count("b'1'") == done.count("b'9'") == 1
    # Spark's own note of the last batch is lost, so it runs that batch again
    last = max(int(n) for n in os.listdir(f"{scratch}/ckpt/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{scratch}/ckpt/commits/{name}"):
            os.remove(f"{scratch}/ckpt/commits/{name}")
    assert run() == done
    handled = topics.open_handled(spark, f"{scratch}/out").read("handled").collect()
    assert sorted((r.partition, r.offset) for r in handled) == [(0, 1), (0, 2), (0, 3), (0, 7), (0, 9), (1, 8)]


def test_tables_in_several_files_are_published_whole(spark, scratch):
    for seqs in (range(0, 30), range(30, 60)):
        land_requests(spark, scratch, seqs)
    found = topics.stream_requests_to_topics(spark, scratch).select("topic", "seq").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, requests.requests_to_topics(spark, scratch).select("topic", "seq").collect()))
