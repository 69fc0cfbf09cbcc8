"""Access records and application log routing on small made-up rows."""

import datetime as dt
import json

from statefold.operators import logs

UTC = dt.timezone.utc


def _requests(spark, rows):
    return spark.createDataFrame(
        rows,
        "request_seq long, received_at timestamp, finished_at timestamp, method string, path string, "
        "query_string string, host string, remote_addr string, forwarded_for string, request_id string, status int",
    )


def test_access_records(spark):
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=UTC)
    # Made-up requests: repeated and encoded parameters, hosts with ports, empty request ids.
    rows = [
        (1, t0, t0 + dt.timedelta(microseconds=2675000), "POST", "/user/1/event/add", "a=1&a=2&a=1&b=x+y&&c", "example.com:5000", "192.0.2.1", None, "", 204),
        (2, t0, t0 + dt.timedelta(microseconds=5000), "GET", "/x", "n%C3%A9=%41", None, "192.0.2.2", "203.0.113.9, 198.51.100.1", "r2", 404),
        (3, t0, t0, "GET", "/favicon.ico", "", "h", "192.0.2.3", None, None, 404),
        (4, t0, t0, "GET", "/staticky", "", "h", "192.0.2.4", "", None, 404),
    ]
    got = {r.request_seq: r for r in logs.access_records(_requests(spark, rows)).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert one.params == {"a": ["1", "2"], "b": ["x y"], "c": [""]}
    assert one.duration == 2.68
    assert one.host == "example.com" and one.ip == "192.0.2.1" and one.request_id is None
    assert one.line == (
        'method=POST path=/user/1/event/add status=204 ip=192.0.2.1 host=example.com '
        'params={"a":["1","2"],"b":["x y"],"c":[""]} duration=2.68'
    )
    two = got[2]
    assert two.host == "" and two.ip == "203.0.113.9, 198.51.100.1"
    assert json.loads(two.line.split("params=")[1].split(" duration=")[0]) == {"né": ["A"]}
    assert two.duration == 0.01 and two.line.endswith("duration=0.01 request_id=r2")


def test_log_routing_and_layouts(spark):
    t0 = dt.datetime(2026, 3, 2, 9, 5, 7, tzinfo=UTC)
    # Made-up log records with non-standard level spellings.
    rows = [
        (t0, "app", 1, 2, "a.py", 3, "f", " warn ", "m1"),
        (t0, "werkzeug", 1, 2, "a.py", 3, "f", "INFO", "m2"),
        (t0, "werkzeug", 1, 2, "a.py", 3, "f", "error", "m3"),
        (t0, "app", 1, 2, "a.py", 3, "f", None, "m4"),
        (t0, "app", 1, 2, "a.py", 3, "f", "DEBUG", "m5"),
        (t0, "my_module", 1, 2, "a.py", 3, "f", "CRITICAL", "m6"),
    ]
    df = spark.createDataFrame(rows, "ts timestamp, logger string, process int, thread long, filename string, lineno int, func string, level string, message string")
    routed = sorted((r.sink, r.message, r.level) for r in logs.route_to_sinks(df).collect())
    assert routed == [
        ("error", "m3", "ERROR"),
        ("error", "m6", "CRITICAL"),
        ("info", "m1", "WARNING"),
        ("info", "m3", "ERROR"),
        ("info", "m6", "CRITICAL"),
    ]
    lines = {r.line_extra.split()[-1]: r for r in logs.format_layouts(df).collect()}
    assert lines["m1"].line_f == "2026/03/02 09:05:07 UTC+0000  warn    m1"
    assert lines["m4"].line_simple == "2026/03/02 09:05:07 UTC+0000 1 a.py 3  m4"
    assert lines["m5"].line_extra == "2026/03/02 09:05:07 UTC+0000 1 2 a.py 3 f DEBUG m5"
