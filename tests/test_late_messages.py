"""Late messages change the streamed table as if they had come in time. All messages are made up."""

import datetime as dt
import json

from statefold import config
from statefold.functions import avro
from statefold.streaming import jobs
from pyspark.sql import functions as F

START = dt.datetime(2026, 3, 2)


def _land(spark, folder, topic, rows):
    """Append (seq, value) rows to a topic folder, one offset per seq, landing in seq order."""
    records = [(seq, None, value, topic, 0, seq, START + dt.timedelta(seconds=seq), 0) for seq, value in rows]
    spark.createDataFrame(records, config.TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _reset(spark, user):
    frame = avro.encode_frame(F.lit("add"), F.lit(user % 2), F.lit(user).cast("bigint"), config.PRODUCER_SCHEMA_ID)
    return bytes(spark.range(1).select(frame.alias("v")).first()["v"])


def _update(user, name, details):
    return json.dumps({"userId": user, "eventName": name, "groupId": user % 2, "details": details}).encode()


def test_late_updates(spark, scratch):
    registry = f"{scratch}/registry"
    spark.createDataFrame(
        [(config.PRODUCER_SCHEMA_ID, config.TYPED_SUBJECT)], "schema_id int, subject string"
    ).write.parquet(registry)
    paths = jobs.StreamPaths((f"{scratch}/json", "*.parquet"), (f"{scratch}/typed", "*.parquet"), registry, None, f"{scratch}/out")
    _land(spark, f"{scratch}/typed", config.TYPED_TOPIC, [(10, _reset(spark, 1)), (1, _reset(spark, 2))])
    _land(spark, f"{scratch}/json", config.JSON_TOPIC, [(20, _update(2, "later", {"k": "new"}))])
    # a first write that was interrupted leaves a folder without files
    (spark.sparkContext._jvm.java.io.File(f"{scratch}/out/landed/batch=0")).mkdirs()
    jobs.start_state_stream(spark, paths, available_now=True).awaitTermination()
    _land(spark, f"{scratch}/json", config.JSON_TOPIC, [(5, _update(1, "early", {"k": "v"})), (6, _update(2, "early", {"k": "old"}))])
    jobs.start_state_stream(spark, paths, available_now=True).awaitTermination()

    rows = {r.user_id: (r.name, {k: v for k, v in r.details.items() if k != "created_at"}) for r in jobs.final_state(spark, paths).collect()}
    assert rows == {1: ("add", {}), 2: ("later", {"k": "old"})}
    assert [(r.seq, r.reason) for r in jobs.final_rejects(spark, paths).collect()] == [(5, "unknown_user")]


def test_text_after_a_json_value_is_rejected(spark):
    from statefold.operators import messages

    good = ['{"userId":7,"groupId":1,"eventName":"x","details":{"a":"}} ] {"}}', '{"userId":7,"groupId":1,"eventName":"x","details":{"a":[{"b":1}]}} \n']
    bad = [good[0] + "}", good[0] + ' {"b":2}', good[0] + ',{"b":2}', good[0] + '],[{"b":2}', good[0] + ',"b":{}', ""]
    ids = ['{"userId":"7\\n","groupId":1,"eventName":"x","details":{}}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad + ids)], "seq long, _text string")
    reasons = [r.reason for r in messages.classify_json(df).orderBy("seq").collect()]
    assert reasons == [None] * len(good) + ["bad_json"] * len(bad) + ["bad_id"]
