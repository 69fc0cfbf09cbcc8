"""Decodes framed Avro byte by byte, as a plain statement of what a valid frame is."""

from __future__ import annotations

_INT_LIMIT = 1 << 32


def _read_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int] | None:
    """Unsigned varint at ``pos`` (7 bits per byte, low group first): (value, next pos),
    or None when the bytes run out or it is longer than ``max_bytes``."""
    value = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            return None
        byte = buf[pos]
        pos += 1
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, pos
    return None


def _unzigzag(n: int) -> int:
    return (n >> 1) ^ -(n & 1)


def decode_frame_bytes(value: bytes | None) -> tuple[bool, int | None, str | None, int | None, int | None]:
    """Decode one framed message: (framed, schema_id, event_name, group_id, user_id).

    ``framed`` is true when the bytes are exactly one record after the 5-byte header:
    a string whose length is a valid long varint and whose bytes are UTF-8, then two
    int varints of at most 5 bytes within 32 bits, and nothing after them.
    """
    if value is None or len(value) < 5:
        return False, None, None, None, None
    schema_id = int.from_bytes(value[1:5], "big")
    if value[0] != 0:
        return False, schema_id, None, None, None
    body = value[5:]
    head = _read_varint(body, 0, 10)
    if head is None:
        return False, schema_id, None, None, None
    length, pos = _unzigzag(head[0]), head[1]
    if length < 0 or pos + length > len(body):
        return False, schema_id, None, None, None
    try:
        name = body[pos : pos + length].decode("utf-8")
    except UnicodeDecodeError:
        return False, schema_id, None, None, None
    pos += length
    ints = []
    for _ in range(2):
        read = _read_varint(body, pos, 5)
        if read is None or read[0] >= _INT_LIMIT:
            return False, schema_id, None, None, None
        ints.append(_unzigzag(read[0]))
        pos = read[1]
    if pos != len(body):
        return False, schema_id, None, None, None
    return True, schema_id, name, ints[0], ints[1]
