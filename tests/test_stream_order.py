"""However messages are cut into batches, the stream ends where the batch plans do. All messages are made up."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from statefold import config
from statefold.functions import avro
from statefold.plans import state as state_plans
from statefold.sources import batch_tables
from statefold.sources.batch_tables import BatchTables, Table, newest
from statefold.streaming import jobs

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def update(user, details, name="view"):
    return json.dumps({"userId": user, "eventName": name, "groupId": user % 2, "details": details}).encode()


class Service:
    """Topic tables that grow by one file per topic and batch, and the stream that follows them."""

    def __init__(self, spark, base, prior=()):
        self.spark, self.base = spark, base
        frame = avro.encode_frame(F.lit("add"), F.col("g").cast("int"), F.col("u"), config.PRODUCER_SCHEMA_ID)
        pairs = spark.range(12).select((F.col("id") % 6).alias("u"), (F.col("id") % 2).alias("g")).select("u", "g", frame.alias("v"))
        self.reset = {(r.u, r.g): bytes(r.v) for r in pairs.collect()}
        save = lambda df, name: df.write.parquet(f"{base}/{name}.parquet")
        save(spark.createDataFrame([(config.PRODUCER_SCHEMA_ID, config.TYPED_SUBJECT)], "schema_id int, subject string"), "schema_registry")
        save(spark.createDataFrame(list(prior), config.STATE_SCHEMA), "user_event_state")
        topics = [(f"{base}/{t}.parquet", "*.parquet") for t in ("event_topic", "event_schema_topic")]
        self.paths = jobs.StreamPaths(*topics, f"{base}/schema_registry.parquet", f"{base}/user_event_state.parquet", f"{base}/out")

    def land(self, rows):
        """Rows of topic, seq, second of landing, offset, value; then the stream runs over them."""
        for topic, table in ((config.JSON_TOPIC, "event_topic"), (config.TYPED_TOPIC, "event_schema_topic")):
            records = [(seq, None, value, t, 0, offset, START + dt.timedelta(seconds=at), 0) for t, seq, at, offset, value in rows if t == topic]
            self.spark.createDataFrame(records, config.TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.base}/{table}.parquet")
        jobs.start_state_stream(self.spark, self.paths, available_now=True).awaitTermination()

    def check(self):
        """State, rejects and hourly counts equal those of the batch plans over the same tables."""
        plain = lambda df: sorted((r.user_id, r.group_id, sorted((r.details or {}).items()), str(r.event_timestamp), r.name) for r in df.collect())
        assert plain(jobs.final_state(self.spark, self.paths)) == plain(state_plans.current_user_state(self.spark, self.base))
        rejects = lambda df: sorted(map(repr, df.collect()))
        msgs, result = state_plans.fold_topics(self.spark, self.base)
        want = state_plans.rejects_with_time(msgs, result).cache()
        found = jobs.final_rejects(self.spark, self.paths)
        assert rejects(found) == rejects(want.select(*found.columns))
        hour = F.date_trunc("hour", "timestamp").alias("window_start")
        applied = msgs.resets.select(F.lit(config.TYPED_TOPIC).alias("topic"), F.col("clock").alias("timestamp")).unionByName(result.known.select("topic", "timestamp"))
        counts = applied.select(hour, "topic", F.lit(1).alias("a"), F.lit(0).alias("r")).union(want.select(hour, "topic", F.lit(0), F.lit(1)))
        counts = counts.groupBy("window_start", "topic").agg(F.sum("a").alias("applied"), F.sum("r").alias("rejected"))
        assert rejects(jobs.message_volume(self.spark, self.paths)) == rejects(counts)


def test_a_later_landing_that_counts_replaces_the_one_before(spark, scratch):
    service = Service(spark, scratch, [(1, 1, {"a": "old"}, START, "add"), (2, 0, {}, START, "add")])
    event, typed = config.JSON_TOPIC, config.TYPED_TOPIC
    service.land([(event, 5, 50, 5, update(1, {"b": "x"})), (event, 6, 60, 6, b"{broken"), (event, 7, 70, 7, update(2, {"c": "y"})), (typed, 8, 80, 8, service.reset[3, 1])])
    service.check()
    # copies that landed before: a broken one, a good one, one of another user, and one with a foreign header
    service.land([(event, 5, 40, 1, b"{broken"), (event, 6, 30, 2, update(2, {"d": "z"})), (event, 7, 20, 3, update(1, {"c": "y"})), (typed, 8, 10, 4, b"\x01")])
    service.check()
    state = {r.user_id: r.details for r in jobs.final_state(spark, service.paths).collect()}
    assert state == {1: {"a": "old", "c": "y"}, 2: {"d": "z"}}
    assert {(r.seq, r.reason) for r in jobs.final_rejects(spark, service.paths).collect()} == {(5, "bad_json"), (8, "bad_avro")}


def test_any_order_of_arrival(spark, scratch):
    rng = random.Random(9)
    service = Service(spark, scratch, [(0, 0, {"k0": "prior"}, START, "add"), (0, 1, None, None, None)])
    rows = []
    for seq in range(1, 90):
        user, second = rng.randrange(6), 200 * seq + rng.randrange(5000)
        if rng.random() < 0.25:
            rows.append((config.TYPED_TOPIC, seq, second, seq, service.reset[user, user % 2]))
        else:
            rows.append((config.JSON_TOPIC, seq, second, seq, update(user, {f"k{rng.randrange(4)}": str(seq)}, f"n{seq}")))
        if rng.random() < 0.2:
            rows.append((rows[-1][0], seq, second + rng.choice([-90, 90]), 1000 + seq, rng.choice([rows[-1][4], b"broken"])))
    rows += [(config.JSON_TOPIC, None, 100 * k, 2000 + k, b"no seq") for k in range(6)]
    rng.shuffle(rows)
    for k in range(4):
        service.land(rows[k::4] + rows[:2])  # two rows are read again each time
        if k % 2:
            service.check()


def test_folders_stay_few(spark, scratch, monkeypatch):
    """Over many batches a reader opens few folders, and an interrupted batch leaves no trace."""
    monkeypatch.setattr(batch_tables, "FANOUT", 3)
    schema = jobs.schema_of(k=jobs.T.LongType(), part=jobs.T.LongType(), v=jobs.T.LongType())
    tables = {"rows": Table(schema, key=("k",), part="part"), "log": Table(schema)}
    rows = lambda n: spark.createDataFrame([(n % 5, n % 5 % 2, n), (9, 1, n)], schema).coalesce(1)
    for n in range(27):
        if n % 10 == 4:  # a first try that fails before its end, and one whose end is not noted
            BatchTables(spark, scratch, tables, n).write("rows", rows(-1))
        for _ in range(1 + (n % 10 == 7)):
            batch = BatchTables(spark, scratch, tables, n)
            assert batch.last == (n - 1 if n else None)
            assert len(batch.paths("log")) <= 6 and len(batch.paths("rows", [1])) <= 6
            batch.write("rows", rows(n))
            batch.write("log", rows(n))
            batch.finish()
    kept = BatchTables(spark, scratch, tables)
    assert {r.k: r.v for r in newest(kept.read("rows"), ["k"]).collect()} == {0: 25, 1: 26, 2: 22, 3: 23, 4: 24, 9: 26}
    assert {r.k for r in kept.read("rows", [1]).collect()} == {1, 3, 9}
    assert sorted(r.v for r in kept.read("log").where("k = 9").collect()) == list(range(27))
    # a manifest that was torn while written: the one before counts
    (newest_slot,) = [s for s in (0, 1) if json.loads(open(f"{scratch}/_manifest-{s}").read())["batch"] == 26]
    batch_tables.write_text(spark, f"{scratch}/_manifest-{newest_slot}", '{"batch": 26, "tab')
    assert BatchTables(spark, scratch, tables).last == 25
