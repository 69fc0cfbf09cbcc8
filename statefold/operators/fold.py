"""Fold decoded messages into the keyed user-state table.

Sequential rule, message by message in ``seq`` order over the prior state:

- a reset (typed topic) replaces row ``(userId, groupId)`` with a fresh one: details
  ``{created_at}``, its name and time; it creates the row when absent;
- an update (JSON topic) merges its details into every row its user has at that moment
  (its own ``groupId`` is ignored) and takes over name and time; when the user has no
  row yet it is rejected as ``unknown_user``.

Under the default rule the stored value wins a shared details key, so an update only
adds keys; under ``prefer="incoming"`` the update's value replaces the stored one.

The set-based form computed here: a key's final row is its last reset (or its prior
row when never reset) merged with the updates of its user that come after that reset.
Per ``(key, detail key)`` the winning value is the earliest (stored wins) or latest
(incoming wins) among those updates, so the work is a join of updates to their user's
keys and an aggregation with map-side partial aggregation. One account can hold a large
share of all updates, so the updates are counted per user first. The join is on the user and a
salt taken from ``seq``, with a salt for every ``ROWS_PER_SALT`` updates that the user has, and the narrow
key rows are repeated for each. The updates shrink to one entry per detail key before the next
shuffle. No step gathers a user's history into one task or array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statefold import config
from statefold.functions import timefmt
from statefold.sources.tables import conform_state

KEY = list(config.STATE_KEY)

#: Stands for the seq of what the prior state holds.
EARLIEST = -(2**63)

#: So many of a user's updates, on average, meet the user's keys in one task.
ROWS_PER_SALT = 250_000


@dataclass
class FoldResult:
    """``state``: the new table; ``unknown``: updates rejected as ``unknown_user``;
    ``known``: updates that applied to at least one row; ``changed``: the rows of the keys
    the messages wrote, which is all an upsert needs to store."""

    state: DataFrame
    unknown: DataFrame
    known: DataFrame
    changed: DataFrame


def key_history(prior: DataFrame, resets: DataFrame) -> DataFrame:
    """One row per state key that exists at any point: its ``prior`` row's values (NULL
    without one), its first reset seq, and its last reset (seq, name, clock)."""
    reset_keys = resets.groupBy(*KEY).agg(
        F.min("seq").alias("first_reset"),
        F.max_by(F.struct("seq", "name", "clock"), "seq").alias("last_reset"),
    )
    prior_keys = prior.select(*KEY, F.struct("details", "event_timestamp", "name").alias("prior"))
    return prior_keys.join(reset_keys, KEY, "full")


def births(keys: DataFrame) -> DataFrame:
    """When each key of ``key_history`` came to be and was last reset, as ``route_updates`` takes it."""
    born = F.when(F.col("prior").isNotNull(), F.lit(EARLIEST)).otherwise(F.col("first_reset"))
    return keys.select(*KEY, born.alias("key_born"), F.col("last_reset.seq").alias("last_reset_seq"))


def salts_of_busy_users(messages: DataFrame) -> DataFrame:
    """The users with more than ``ROWS_PER_SALT`` messages and the number of salts (``_salts``) each needs.

    There is at most one such user for every ``ROWS_PER_SALT`` messages, so the result is small enough to broadcast.
    """
    counts = messages.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_SALT).cast("int").alias("_salts"))
    return F.broadcast(counts.where("_salts > 1"))


def route_updates(updates: DataFrame, keys: DataFrame, traffic: DataFrame | None = None) -> DataFrame:
    """Each update beside every key of its user, or once beside none.

    ``keys`` has ``key_born``, the seq after which the key exists, and ``last_reset_seq``. Adds ``user_born``, the
    first of a user's ``key_born``. ``user_lead`` marks one of an update's rows, so that updates can be counted.
    ``traffic`` tells how busy users are, by a row with their ``user_id`` for every message. Where updates are costly to
    compute, a cheaper source saves computing them twice; the result does not depend on it.
    """
    user, busy = Window.partitionBy("user_id"), salts_of_busy_users(updates if traffic is None else traffic)
    rows = keys.select(
        *KEY,
        "key_born",
        "last_reset_seq",
        F.min("key_born").over(user).alias("user_born"),
        (F.col("group_id") == F.min("group_id").over(user)).alias("user_lead"),
    )
    last_salt = F.coalesce("_salts", F.lit(1)) - 1
    rows = rows.join(busy, "user_id", "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), last_salt))).drop("_salts")
    salted = updates.drop("group_id").join(busy, "user_id", "left")
    salted = salted.withColumn("_salt", F.pmod(F.hash("seq"), last_salt + 1)).drop("_salts")
    # parsed messages are much larger than the optimizer's estimate, by which it would broadcast them all
    return salted.join(rows.hint("merge"), ["user_id", "_salt"], "left").drop("_salt")


def merge_details(stored, incoming, prefer: str = "stored"):
    """Union of two maps where the stored (or incoming) value wins a shared key."""
    if prefer == "stored":
        return F.map_concat(stored, F.map_filter(incoming, lambda k, v: ~F.map_contains_key(stored, k)))
    if prefer == "incoming":
        return F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(incoming, k)), incoming)
    raise ValueError(f"prefer must be 'stored' or 'incoming', not {prefer!r}")


def _empty_map():
    return F.create_map().cast("map<string,string>")


def fold(prior: DataFrame, resets: DataFrame, updates: DataFrame, prefer: str = "stored", traffic: DataFrame | None = None) -> FoldResult:
    """Apply resets and updates in seq order to the prior state; for ``traffic`` see ``route_updates``."""
    keys = key_history(conform_state(prior), resets)
    routed = route_updates(updates, births(keys), traffic)
    is_known = F.coalesce(F.col("user_born") < F.col("seq"), F.lit(False))
    once = routed.where(F.coalesce("user_lead", F.lit(True)))
    known, unknown = (once.where(c).select(*[x for x in updates.columns if x != "group_id"]) for c in (is_known, ~is_known))

    effective = routed.where(
        (F.col("key_born") < F.col("seq")) & (F.col("seq") > F.coalesce("last_reset_seq", F.lit(EARLIEST)))
    )
    pick = F.min_by if prefer == "stored" else F.max_by
    event = F.struct("seq", "name", "clock")
    entry = F.struct("_k", "_v")
    merged = (
        effective.select(*KEY, "seq", event.alias("_event"), F.explode_outer("details").alias("_k", "_v"))
        .groupBy(*KEY, "_k")
        .agg(pick("_v", "seq").alias("_v"), F.max_by("_event", "seq").alias("_event"))
        .groupBy(*KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.when(F.col("_k").isNotNull(), entry))).alias("_upd"),
            F.max_by("_event", "_event.seq").alias("_event"),
        )
    )

    # updates of before the last reset are left out, so the last update is later than that reset
    last = F.coalesce("_event", "last_reset")
    base = F.when(F.col("last_reset").isNotNull(), timefmt.initial_details(F.col("last_reset.clock"))).otherwise(
        F.coalesce("prior.details", _empty_map())
    )
    is_touched = last.isNotNull()
    state = keys.join(merged, KEY, "left").select(
        *[F.col(c).cast("int").alias(c) for c in KEY],
        F.when(is_touched, merge_details(base, F.coalesce("_upd", _empty_map()), prefer)).otherwise(F.col("prior.details")).alias("details"),
        F.when(is_touched, timefmt.to_millis(last["clock"])).otherwise(F.col("prior.event_timestamp")).alias("event_timestamp"),
        F.when(is_touched, last["name"]).otherwise(F.col("prior.name")).alias("name"),
        is_touched.alias("_touched"),
    )
    return FoldResult(state=state.drop("_touched"), unknown=unknown, known=known, changed=state.where("_touched").drop("_touched"))


def unknown_rejects(unknown: DataFrame) -> DataFrame:
    """``unknown_user`` rejects in the quarantine layout."""
    return unknown.select(
        "topic", "partition", "offset", "seq", F.lit("unknown_user").alias("reason"), F.col("raw"), "timestamp"
    )
