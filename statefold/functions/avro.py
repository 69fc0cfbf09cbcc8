"""Framed Avro for the typed topic.

A framed message is byte 0, a 4-byte big-endian schema id, then the binary Avro record
``eventName`` (string), ``groupId`` (int), ``userId`` (int). Avro writes ints and longs
as zig-zag varints (7 bits per byte, low group first, high bit = more) and a string as
its byte length followed by UTF-8 bytes.

Encoding is built from column expressions; decoding reads all records of an Arrow batch side by
side. Neither needs a connector jar.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.functions import json_fields
from statefold.operators import barrier

DECODED_TYPE = "struct<framed:boolean,schema_id:bigint,name:binary,group_id:int,user_id:int>"


def read_varints(data: np.ndarray, at: np.ndarray, stop: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An unsigned varint of up to ``most`` bytes from each place: the values, the places after them, and which are whole."""
    values, whole, is_open = np.zeros(len(at), dtype=np.uint64), np.zeros(len(at), dtype=bool), np.ones(len(at), dtype=bool)
    for i in range(most):
        is_open = is_open & (at < stop)
        byte = np.where(is_open, data[np.where(is_open, at, 0)], 0)
        if i == 9:  # the tenth byte has room for one bit
            is_open = is_open & (byte < 2)
        values |= (byte & 127).astype(np.uint64) << np.uint64(7 * i)
        at = at + is_open
        whole |= is_open & (byte < 128)
        is_open = is_open & (byte >= 128)
    return values, at, whole


def unzigzag(n: np.ndarray) -> np.ndarray:
    return (n >> np.uint64(1)).astype(np.int64) ^ -(n & np.uint64(1)).astype(np.int64)


def decode_array(frames: pa.Array) -> pa.Array:
    """Decode all frames of a batch at once; see ``decode_frames``. The name comes as bytes that may not be UTF-8."""
    if not len(frames):
        return pa.array([], pa.struct([("framed", pa.bool_()), ("schema_id", pa.int64()), ("name", pa.binary()), ("group_id", pa.int32()), ("user_id", pa.int32())]))
    frames = pc.fill_null(frames, b"").cast(pa.large_binary())
    _, offsets, values = frames.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[frames.offset : frames.offset + len(frames) + 1]
    start, stop = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
    data = np.append(np.frombuffer(values or b"", dtype=np.uint8)[bounds[0] : bounds[-1]], np.zeros(5, dtype=np.uint8))
    has_head = stop - start >= 5
    ids = np.stack([data[start + 1 + i] for i in range(4)]).astype(np.int64)
    schema_id = ids[0] << 24 | ids[1] << 16 | ids[2] << 8 | ids[3]

    size, name_at, framed = read_varints(data, np.minimum(start + 5, stop), stop, 10)
    size = unzigzag(size)
    framed &= has_head & (data[start] == 0) & (size >= 0) & (size <= stop - name_at)
    name_at = np.where(framed, name_at, start)
    name_end = name_at + np.where(framed, size, 0)
    at, ints = name_end, []
    for _ in range(2):
        n, at, whole = read_varints(data, at, stop, 5)
        framed &= whole & (n < 1 << 32)
        ints.append(unzigzag(n))
    framed &= at == stop
    # before, in and after the name: the pieces lie end to end, so they need no copy
    cuts = np.append(np.stack([start, name_at, name_end], axis=1), stop[-1:])
    pieces = pa.Array.from_buffers(pa.large_binary(), 3 * len(start), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    names = pc.if_else(pa.array(framed), pieces.take(pa.array(np.arange(1, 3 * len(start), 3))), None).cast(pa.binary())
    numbers = [pa.array(np.where(framed, i, 0).astype(np.int32), mask=~framed) for i in ints]
    return pa.StructArray.from_arrays(
        [pa.array(framed), pa.array(schema_id, mask=~has_head), names, *numbers], ["framed", "schema_id", "name", "group_id", "user_id"]
    )


# Ship this module's code with the function, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_frames(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``avro_framed``, ``schema_id``, ``event_name``, ``group_id`` and ``user_id``.

    ``avro_framed`` is true when the bytes are exactly one record after the 5-byte header: a string
    whose length is a valid long varint and whose bytes are UTF-8, then two int varints of at most 5 bytes
    within 32 bits, and nothing after them; else the fields are NULL. Whether the schema id is registered is
    checked by the caller. Where the numbers lie depends on the string's length; in column expressions that takes text
    patterns and is several times slower than reading all records of an Arrow batch side by side.
    """
    decoded = F.arrow_udf(decode_array, DECODED_TYPE)(F.col(value_col))
    rows = barrier.materialize(df.withColumn("_avro", decoded), _name=json_fields.utf8_text(F.col("_avro.name")))
    field = lambda c: F.when(F.col("avro_framed"), F.col(c))
    return rows.withColumn("avro_framed", F.coalesce(F.col("_avro.framed") & F.col("_name").isNotNull(), F.lit(False))).withColumns(
        {"schema_id": F.col("_avro.schema_id"), "event_name": field("_name"), "group_id": field("_avro.group_id"), "user_id": field("_avro.user_id")}
    ).drop("_avro", "_name")


def varint_hex(n: Column, max_bytes: int = 5) -> Column:
    """Hex text of the zig-zag varint encoding of a 32-bit integer column.

    Unrolled over the at most ``max_bytes`` bytes a 32-bit value needs, so it compiles
    to plain arithmetic.
    """
    nn = n.cast("bigint")
    zz = F.shiftleft(nn, 1).bitwiseXOR(F.shiftright(nn, 63))
    parts = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(zz, 7 * i)
        more = F.shiftrightunsigned(zz, 7 * (i + 1)) != 0
        byte = rest.bitwiseAND(F.lit(127)).bitwiseOR(F.when(more, F.lit(128)).otherwise(F.lit(0)))
        emit = F.lit(True) if i == 0 else (rest != 0)
        parts.append(F.when(emit, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.concat(*parts)


def encode_frame(event_name: Column, group_id: Column, user_id: Column, schema_id: int) -> Column:
    """Framed Avro bytes of one ``(eventName, groupId, userId)`` record."""
    name_bytes = F.encode(event_name, "UTF-8")
    header = F.lit("00" + format(schema_id, "08X"))
    return F.unhex(
        F.concat(
            header,
            varint_hex(F.octet_length(name_bytes)),
            F.hex(name_bytes),
            varint_hex(group_id),
            varint_hex(user_id),
        )
    )
