"""Producer side: routed requests re-create the messages the topics hold."""

import json
import random

from pyspark.sql import functions as F

from statefold.functions import avro
from statefold.plans import requests as request_plans
from statefold.sources import tables
from tests.avro_model import decode_frame_bytes
from tests.conftest import data_dir

# Framed-record bodies written by the Apache Avro library for the event record schema.
AVRO_VECTORS = [
    ("add", 0, 0, "066164640000"),
    ("add", 1, 7, "06616464020E"),
    ("delete", 0, 64, "0C64656C657465008001"),
    ("add", 1, 2147483647, "0661646402FEFFFFFF0F"),
]


def test_avro_vectors_decode():
    for name, group, user, body in AVRO_VECTORS:
        framed = bytes.fromhex("0000000001" + body)
        assert decode_frame_bytes(framed) == (True, 1, name, group, user)


def test_frames_decode_as_byte_by_byte(spark):
    """Valid frames, each cut, changed or extended in random places."""
    rng, base = random.Random(3), [bytes.fromhex("0000000001" + body) for *_, body in AVRO_VECTORS]
    base += [bytes.fromhex(f"00000000{n:02X}" + body) for n, body in ((7, "000000"), (7, "8000" + "0000"), (1, "04C3A9" + "0103"), (1, "808080808080808080000204"))]
    base += [bytes.fromhex("0000000001808080808080808080" + x + "0204") for x in ("01", "02", "7F")]
    base += [bytes.fromhex("0000000001") + bytes([0x80 | 2000 * 2 % 128, 2000 * 2 // 128]) + b"n" * 2000 + b"\x01\xff\xff\xff\xff\x0f"]
    frames = [None, b"", b"\x00", *base]
    for _ in range(3000):
        frame = bytearray(rng.choice(base))
        for _ in range(rng.randint(1, 2)):
            at = rng.randrange(len(frame))
            frame[at : at + rng.choice([0, 1, 1, 2])] = rng.choice([b"", b"\x00", b"\x80", b"\xff", bytes([rng.randrange(256)])])
            frame = frame or bytearray(b"x")
        frames.append(bytes(frame))
    df = spark.createDataFrame(list(enumerate(frames)), "n int, value binary")
    got = {r.n: tuple(r)[1:] for r in avro.decode_frames(df).select("n", "avro_framed", "schema_id", "event_name", "group_id", "user_id").collect()}
    assert got == {n: decode_frame_bytes(frame) for n, frame in enumerate(frames)}
    assert sum(r[0] for r in got.values()) > 300


def test_avro_vectors_encode(spark):
    from statefold.functions.avro import encode_frame

    rows = spark.createDataFrame([(n, g, u) for n, g, u, _ in AVRO_VECTORS], "n string, g int, u int")
    got = [bytes(r[0]).hex().upper() for r in rows.select(encode_frame(F.col("n"), F.col("g"), F.col("u"), 1)).collect()]
    assert got == ["0000000001" + body for *_, body in AVRO_VECTORS]


def test_malformed_frames_are_rejected():
    assert decode_frame_bytes(None)[0] is False
    assert decode_frame_bytes(b"")[0] is False
    assert decode_frame_bytes(bytes.fromhex("0100000001066164640000"))[0] is False  # wrong magic byte
    assert decode_frame_bytes(bytes.fromhex("0000000001066164"))[0] is False  # truncated string
    assert decode_frame_bytes(bytes.fromhex("00000000010661646400ffffffffffff"))[0] is False  # overlong int
    assert decode_frame_bytes(bytes.fromhex("000000000106616464000000"))[0] is False  # trailing byte


def test_routed_messages_match_landed_ones(spark):
    base = data_dir("sf0.001")
    mine = request_plans.requests_to_topics(spark, base).alias("m")
    landed = tables.read_both_topics(spark, base).where("seq is not null").dropDuplicates(["topic", "seq"]).alias("l")
    rows = (
        mine.join(landed, ["topic", "seq"])
        .select("topic", F.col("m.value").alias("mv"), F.col("l.value").alias("lv"), F.col("m.key").alias("mk"), F.col("l.key").alias("lk"))
        .collect()
    )
    assert rows
    for r in rows:
        if r.topic == "event_schema":
            assert bytes(r.mv) == bytes(r.lv)
        else:
            assert json.loads(bytes(r.mv)) == json.loads(bytes(r.lv))
            assert bytes(r.mk) == bytes(r.lk)


def test_unsent_reasons(spark):
    # Made-up requests covering each reason a request yields no message.
    reqs = spark.createDataFrame(
        [
            (1, "/user/2147483648/event/add", None),
            (2, "/user/5/event/update", None),
            (3, "/user/5/event/update", "{bad"),
            (4, "/user/5/event/update", '{"a": 1, "a": 2}'),
            (5, "/user/5/event/update", "[1, 2]"),
            (6, "/user/5/event/update", '{"details": {}}'),
            (7, "/user/05/event/Add", "{}"),
            (8, "/user/5/event/update/", "{}"),
            (9, "/user/-5/event/update", "{}"),
        ],
        "request_seq long, path string, body string",
    ).select(
        "request_seq",
        F.current_timestamp().alias("received_at"),
        F.current_timestamp().alias("finished_at"),
        F.lit("POST").alias("method"),
        "path",
        "body",
    )
    from statefold.operators import requests as ops

    routed = {r.seq: r for r in ops.route(ops.parse_event_requests(reqs)).collect()}
    assert set(routed) == {1, 2, 3, 4, 5, 6, 7}
    assert [routed[i].reason for i in range(1, 8)] == ["id_too_large", "no_body", "bad_json", "bad_json", "not_object", None, None]
    assert json.loads(bytes(routed[7].value)) == {"userId": 5, "eventName": "Add", "groupId": 1}
    assert bytes(routed[7].key) == b"5"
