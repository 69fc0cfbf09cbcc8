"""A one-message-at-a-time model of the state fold, in plain Python, for tests.

It reads the same Parquet tables with pyarrow and applies every rule literally, in seq
order, so the Spark plans can be compared with a brute-force replay.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
SUBJECT = "event_schema-value"


def _rows(path):
    return pq.read_table(path).to_pylist()


def _dedupe(rows):
    seen = set()
    distinct = []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            distinct.append(r)
    best = {}
    out = []
    for r in distinct:
        if r["seq"] is None:
            out.append(r)
            continue
        k = (r["topic"], r["seq"])
        order = (r["timestamp"], r["partition"], r["offset"])
        if k not in best or order < best[k][0]:
            best[k] = (order, r)
    out.extend(v[1] for v in best.values())
    return out


def _varint(b, i, maxb):
    raw = 0
    for n in range(maxb):
        if i >= len(b):
            return None
        x = b[i]
        i += 1
        raw |= (x & 0x7F) << (7 * n)
        if x < 0x80:
            return raw, i
    return None


def _zz(n):
    return (n >> 1) ^ -(n & 1)


def decode_avro(v, registered):
    if v is None or len(v) < 5 or v[0] != 0:
        return None
    if int.from_bytes(v[1:5], "big") not in registered:
        return None
    b = v[5:]
    r = _varint(b, 0, 10)
    if r is None:
        return None
    n, i = _zz(r[0]), r[1]
    if n < 0 or i + n > len(b):
        return None
    try:
        name = b[i : i + n].decode("utf-8")
    except UnicodeDecodeError:
        return None
    i += n
    ints = []
    for _ in range(2):
        r = _varint(b, i, 5)
        if r is None or r[0] >= 2**32:
            return None
        ints.append(_zz(r[0]))
        i = r[1]
    if i != len(b):
        return None
    return name, ints[0], ints[1]


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(_):
    raise ValueError("not JSON")


def parse_json_object(v):
    if v is None:
        return None
    try:
        text = v.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_no_dups, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def coerce(x):
    if isinstance(x, bool):
        return int(x)
    if isinstance(x, int):
        return x if INT_MIN <= x <= INT_MAX else None
    if isinstance(x, float):
        t = int(x)
        return t if INT_MIN <= t <= INT_MAX else None
    if isinstance(x, str):
        s = x[1:] if x[:1] in "+-" else x
        if s and all("0" <= c <= "9" for c in s):
            t = int(x)
            return t if INT_MIN <= t <= INT_MAX else None
    return None


def detail_text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def created_at(ts):
    s = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return s[:-7] if s.endswith(".000000") else s


def millis(ts):
    return ts.replace(microsecond=ts.microsecond // 1000 * 1000)


def classify(base):
    """(resets, updates, rejects) of the counted messages of both topics."""
    registry = _rows(f"{base}/schema_registry.parquet")
    registered = {r["schema_id"] for r in registry if r["subject"] == SUBJECT}
    typed = _dedupe(_rows(f"{base}/event_schema_topic.parquet"))
    js = _dedupe(_rows(f"{base}/event_topic.parquet"))
    resets, updates, rejects = [], [], []
    for r in typed:
        d = decode_avro(r["value"], registered)
        if d is None:
            rejects.append((r, "bad_avro"))
        elif r["seq"] is None:
            rejects.append((r, "bad_seq"))
        else:
            resets.append(dict(seq=r["seq"], user=d[2], group=d[1], name=d[0], clock=r["timestamp"], row=r))
    for r in js:
        o = parse_json_object(r["value"])
        if o is None:
            rejects.append((r, "bad_json"))
            continue
        if r["seq"] is None:
            rejects.append((r, "bad_seq"))
            continue
        u = coerce(o["userId"]) if "userId" in o else None
        g = coerce(o["groupId"]) if "groupId" in o else None
        if u is None or g is None:
            rejects.append((r, "bad_id"))
            continue
        if not isinstance(o.get("eventName"), str):
            rejects.append((r, "bad_name"))
            continue
        if not isinstance(o.get("details"), dict):
            rejects.append((r, "bad_details"))
            continue
        details = {k: detail_text(v) for k, v in o["details"].items() if v is not None}
        updates.append(dict(seq=r["seq"], user=u, group=g, name=o["eventName"], clock=r["timestamp"], details=details, row=r))
    return resets, updates, rejects


def replay(base, prefer="stored", with_prior=True, log=None):
    """Final state {(user, group): (details, event_timestamp, name)} and rejects.

    ``log`` takes a list for (seq, topic, key, row) of every row written.
    """
    resets, updates, rejects = classify(base)
    state = {}
    if with_prior:
        for r in _rows(f"{base}/user_event_state.parquet"):
            state[(r["user_id"], r["group_id"])] = (
                None if r["details"] is None else dict(r["details"]),
                r["event_timestamp"],
                r["name"],
            )
    by_user = {}
    for k in state:
        by_user.setdefault(k[0], set()).add(k)
    events = [("r", e) for e in resets] + [("u", e) for e in updates]
    events.sort(key=lambda x: x[1]["seq"])
    for kind, e in events:
        if kind == "r":
            k = (e["user"], e["group"])
            state[k] = ({"created_at": created_at(e["clock"])}, millis(e["clock"]), e["name"])
            by_user.setdefault(e["user"], set()).add(k)
            keys = [k]
        else:
            keys = by_user.get(e["user"])
            if not keys:
                rejects.append((e["row"], "unknown_user"))
                continue
            for k in keys:
                old = dict(state[k][0] or {})
                for dk, dv in e["details"].items():
                    if prefer == "incoming" or dk not in old:
                        old[dk] = dv
                state[k] = (old, millis(e["clock"]), e["name"])
        if log is not None:
            log.extend((e["seq"], e["row"]["topic"], k, state[k]) for k in keys)
    return state, rejects


def utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)
