"""Spark plans against SQL stating the same results, run by DuckDB over the same tables."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from statefold.plans import requests as request_plans
from statefold.plans import topics as topic_plans
from tests.conftest import data_dir

CASES = [
    ("parse_event_requests", request_plans.parse_event_requests, request_plans.PARSE_EVENT_REQUESTS_SQL),
    ("validate_typed_events", request_plans.validate_typed_events, request_plans.VALIDATE_TYPED_EVENTS_SQL),
    ("event_code", request_plans.event_code, request_plans.EVENT_CODE_SQL),
    ("next_offsets", request_plans.next_offsets, request_plans.NEXT_OFFSETS_SQL),
    ("dedupe_topic_messages", request_plans.dedupe_topic_messages, request_plans.DEDUPE_TOPIC_MESSAGES_SQL),
    ("late_messages", request_plans.late_messages, request_plans.LATE_MESSAGES_SQL),
    ("out_of_order_arrivals", request_plans.out_of_order_arrivals, request_plans.OUT_OF_ORDER_ARRIVALS_SQL),
    ("topic_partition_profile", request_plans.topic_partition_profile, request_plans.TOPIC_PARTITION_PROFILE_SQL),
    ("scan_state", topic_plans.scan_state, topic_plans.SCAN_STATE_SQL),
    ("source_json_topic", topic_plans.source_json_topic, topic_plans.SOURCE_JSON_TOPIC_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc) if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple):
        return tuple(sorted(v))
    return v


def _duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_plan_matches_sql(spark, name, plan, sql, folder):
    base = data_dir(folder)
    got = sorted((tuple(_norm(x) for x in r) for r in plan(spark, base).collect()), key=repr)
    expected = sorted((tuple(_norm(x) for x in r) for r in _duck(base, sql)), key=repr)
    assert got == expected
