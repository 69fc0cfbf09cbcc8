"""The Spark fold against a brute-force sequential replay of the same tables."""

import pytest

from statefold.plans import state as state_plans
from tests import sequential_model as model
from tests.conftest import data_dir


def _spark_state(df):
    out = {}
    for r in df.collect():
        out[(r.user_id, r.group_id)] = (r.details, model.utc(r.event_timestamp), r.name)
    return out


def _model_state(state):
    return {k: (v[0], model.utc(v[1]), v[2]) for k, v in state.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("prefer", ["stored", "incoming"])
def test_fold_matches_replay(spark, folder, prefer):
    base = data_dir(folder)
    expected, _ = model.replay(base, prefer=prefer)
    if prefer == "stored":
        df = state_plans.current_user_state(spark, base)
    else:
        df = state_plans.current_user_state_incoming(spark, base)
    got = _spark_state(df)
    assert set(got) == set(expected)
    mismatched = [k for k in expected if got[k] != _model_state(expected)[k]]
    assert not mismatched, [(k, got[k], expected[k]) for k in mismatched[:3]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_match_replay(spark, folder):
    base = data_dir(folder)
    _, rejects = model.replay(base)
    expected = sorted((r["topic"], r["partition"], r["offset"], reason) for r, reason in rejects)
    got = sorted(
        (r.topic, r.partition, r.offset, r.reason)
        for r in state_plans.topic_rejects(spark, base).collect()
    )
    assert got == expected


def test_rebuild_matches_replay(spark):
    base = data_dir("sf0.001")
    expected, _ = model.replay(base, with_prior=False)
    got = _spark_state(state_plans.rebuild_state_from_topics(spark, base))
    assert got == _model_state(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_log_matches_replay(spark, folder):
    base, expected = data_dir(folder), []
    model.replay(base, log=expected)
    expected = {(seq, topic, *key): (row[0], model.utc(row[1]), row[2]) for seq, topic, key, row in expected}
    rows = state_plans.state_change_log(spark, base).collect()
    got = {(r.seq, r.topic, r.user_id, r.group_id): (r.details, model.utc(r.event_timestamp), r.name) for r in rows}
    assert len(rows) == len(got)
    assert got == expected
