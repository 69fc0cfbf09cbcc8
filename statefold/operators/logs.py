"""Access-log records of the web front end and routing of application log records.

Access records: one per request except ``/favicon.ico`` and paths starting ``/static``,
with the client ip (``X-Forwarded-For`` as given, else the peer), the host without its
port, the query parameters (each name to its distinct values in order of appearance),
the duration in seconds rounded half up to two decimals, and one formatted line.

Application records go to the ``info`` sink from INFO up and also to the ``error`` sink
from ERROR up; the ``werkzeug`` and ``my_module`` loggers only pass ERROR and above.
Each sink keeps the newest 32 days that have records. The table of (sink, day) pairs is
tiny (one row per day), so ranking it in one window and semi-joining it back is cheap;
adaptive execution broadcasts it from its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold import config
from statefold.functions import timefmt


def _decode_component(text: Column) -> Column:
    """``+`` as space, then ``%XX`` as UTF-8; text with a broken escape keeps it."""
    spaced = F.regexp_replace(text, r"\+", " ")
    return F.coalesce(F.call_function("try_url_decode", text), spaced)


def query_params(query_string: Column) -> Column:
    """``map<string, array<string>>``: each name to its distinct values, in order."""
    parts = F.filter(F.split(F.coalesce(query_string, F.lit("")), "&"), lambda p: p != "")
    entries = F.transform(
        parts,
        lambda p: F.struct(
            _decode_component(F.regexp_extract(p, r"^([^=]*)", 1)).alias("n"),
            _decode_component(F.when(p.contains("="), F.regexp_extract(p, r"^[^=]*=(.*)$", 1)).otherwise(F.lit(""))).alias("v"),
        ),
    )
    names = F.array_distinct(F.transform(entries, lambda e: e["n"]))
    values = F.transform(
        names,
        lambda n: F.array_distinct(F.transform(F.filter(entries, lambda e: e["n"] == n), lambda e: e["v"])),
    )
    return F.map_from_arrays(names, values)


def rounded_duration(start: Column, end: Column) -> Column:
    """Seconds between two timestamps, rounded to two decimals with halves going up."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor((micros + F.lit(5000)) / F.lit(10000)).cast("double") / F.lit(100.0)


def access_records(web_requests: DataFrame) -> DataFrame:
    """One access record and formatted line per logged request."""
    logged = web_requests.where(
        (F.col("path") != "/favicon.ico") & ~F.col("path").startswith("/static")
    )
    rec = logged.select(
        "request_seq",
        "method",
        "path",
        "status",
        F.coalesce("forwarded_for", "remote_addr").alias("ip"),
        F.coalesce(F.substring_index("host", ":", 1), F.lit("")).alias("host"),
        query_params(F.col("query_string")).alias("params"),
        rounded_duration(F.col("received_at"), F.col("finished_at")).alias("duration"),
        F.when(F.col("request_id") != "", F.col("request_id")).alias("request_id"),
        "received_at",
        "finished_at",
    )
    line = F.concat_ws(
        " ",
        F.concat(F.lit("method="), F.col("method")),
        F.concat(F.lit("path="), F.col("path")),
        F.concat(F.lit("status="), F.col("status").cast("string")),
        F.concat(F.lit("ip="), F.col("ip")),
        F.concat(F.lit("host="), F.col("host")),
        F.concat(F.lit("params="), F.to_json("params")),
        F.concat(F.lit("duration="), F.col("duration").cast("string")),
        F.concat(F.lit("request_id="), F.col("request_id")),
    )
    return rec.withColumn("line", line)


def format_layouts(app_log: DataFrame) -> DataFrame:
    """The three configured text layouts of each record."""
    t = timefmt.log_time(F.col("ts"))
    level = F.coalesce(F.col("level"), F.lit(""))
    padded = F.when(F.length(level) >= 8, level).otherwise(F.rpad(level, 8, " "))
    return app_log.select(
        "ts",
        F.concat_ws(" ", t, padded, F.col("message")).alias("line_f"),
        F.concat_ws(" ", t, F.col("process").cast("string"), "filename", F.col("lineno").cast("string"), level, "message").alias(
            "line_simple"
        ),
        F.concat_ws(
            " ",
            t,
            F.col("process").cast("string"),
            F.col("thread").cast("string"),
            "filename",
            F.col("lineno").cast("string"),
            "func",
            level,
            "message",
        ).alias("line_extra"),
    )


def newest_days(rows: DataFrame, days_kept: int = config.LOG_DAYS_KEPT) -> DataFrame:
    """The newest ``days_kept`` values of ``day`` that each ``sink`` has."""
    age = F.dense_rank().over(Window.partitionBy("sink").orderBy(F.col("day").desc()))
    return rows.select("sink", "day").distinct().withColumn("_age", age).where(F.col("_age") <= days_kept).drop("_age")


def route_to_sinks(app_log: DataFrame, days_kept: int = config.LOG_DAYS_KEPT) -> DataFrame:
    """Records per sink and UTC day, newest ``days_kept`` days per sink."""
    ranks = F.create_map(*[x for name, rank in config.LEVEL_RANKS.items() for x in (F.lit(name), F.lit(rank))])
    norm = F.upper(F.trim(F.col("level")))
    norm = F.when(norm == "WARN", F.lit("WARNING")).otherwise(norm)
    ranked = app_log.withColumn("level", norm).withColumn("_rank", F.try_element_at(ranks, F.col("level")))
    kept = ranked.where(
        F.col("_rank").isNotNull() & ~(F.col("logger").isin(*config.QUIET_LOGGERS) & (F.col("_rank") < 40))
    )
    sinks = F.filter(
        F.array(
            F.when(F.col("_rank") >= 20, F.lit("info")),
            F.when(F.col("_rank") >= 40, F.lit("error")),
        ),
        lambda s: s.isNotNull(),
    )
    routed = kept.withColumn("sink", F.explode(sinks)).withColumn("day", F.to_date("ts"))
    newest = newest_days(routed, days_kept)
    line = F.concat_ws(
        " ",
        timefmt.log_time(F.col("ts")),
        F.col("process").cast("string"),
        F.col("thread").cast("string"),
        "filename",
        F.col("lineno").cast("string"),
        "func",
        "level",
        "message",
    )
    return routed.join(newest, ["sink", "day"], "left_semi").select(
        "sink", "day", "ts", "logger", "level", "message", line.alias("line")
    )
