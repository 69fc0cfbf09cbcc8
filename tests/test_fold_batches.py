"""Folding messages in consecutive seq ranges equals folding them all at once."""

import pytest
from pyspark.sql import functions as F

from statefold.operators import fold
from statefold.plans import state as state_plans
from statefold.sources import tables
from tests.conftest import data_dir


def _rows(df):
    return sorted((r.user_id, r.group_id, tuple(sorted((r.details or {}).items())), r.event_timestamp, r.name) for r in df.collect())


@pytest.mark.parametrize("cut_fraction", [0.3, 0.7])
def test_two_batches_equal_one(spark, cut_fraction):
    base = data_dir("sf0.001")
    msgs = state_plans.landed_messages(spark, base)
    prior = tables.scan_state(spark, base)
    lo, hi = msgs.updates.select(F.min("seq"), F.max("seq")).first()
    cut = int(lo + (hi - lo) * cut_fraction)

    def part(df, first):
        return df.where(F.col("seq") <= cut) if first else df.where(F.col("seq") > cut)

    whole = fold.fold(prior, msgs.resets, msgs.updates)
    first = fold.fold(prior, part(msgs.resets, True), part(msgs.updates, True))
    second = fold.fold(first.state, part(msgs.resets, False), part(msgs.updates, False))
    assert _rows(second.state) == _rows(whole.state)
    unknown_split = sorted(r.seq for r in first.unknown.union(second.unknown).select("seq").collect())
    assert unknown_split == sorted(r.seq for r in whole.unknown.select("seq").collect())
