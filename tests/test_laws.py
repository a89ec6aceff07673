"""Laws of the heat score on random made-up messages: deltas telescope,
the first decay is 1, and neither partitioning nor hot-key splitting
changes any result."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from heatlens.operators import snapshots as S
from tests.helpers import messages_df, snapshot

message = st.tuples(st.sampled_from(["A", "B", "C", "1"]), st.integers(-200000, 200000),
                    st.lists(st.integers(0, 5000), min_size=9, max_size=9))


@settings(max_examples=6, deadline=None)
@given(msgs=st.lists(message, min_size=1, max_size=40), parts=st.sampled_from([1, 3, 7]),
       split=st.sampled_from([1, 4, 1_000_000]), copies=st.integers(0, 3))
def test_scoring_laws(spark, msgs, parts, split, copies):
    rows = [(i + 1, snapshot(k, t, tuple(c)), i % 5) for i, (k, t, c) in enumerate(msgs)]
    rows += rows[:copies]
    df = messages_df(spark, rows).repartition(parts)
    scored = {r.seq: r for r in S.scored_snapshots(df, rows_per_split=split).collect()}
    assert len(scored) == len(msgs)
    by_id = {}
    for r in sorted(scored.values(), key=lambda r: r.seq):
        by_id.setdefault(r.id, []).append(r)
    for rs in by_id.values():
        assert rs[0].heat_delta == 0 and rs[0].decay == 1.0
        assert sum(r.heat_delta for r in rs) == rs[-1].raw_heat - rs[0].raw_heat
        for r in rs:
            want = math.exp(-8 * (r.time - rs[0].time) / 864000)
            assert math.isclose(r.decay, want, rel_tol=1e-12)
    plain = {r.id: (r.seq, r.total_heat) for r in S.latest_heat(messages_df(spark, rows)).collect()}
    valid = S.distinct_records(S.valid_rows(df))
    by_agg = {r.id: (r.seq, r.total_heat) for r in S.latest_scored(valid).collect()}
    assert by_agg.keys() == plain.keys()
    for k in plain:
        assert by_agg[k][0] == plain[k][0] and math.isclose(by_agg[k][1], plain[k][1], rel_tol=1e-12)
    split_run = {r.id: (r.seq, r.total_heat) for r in S.latest_heat(df, rows_per_split=split).collect()}
    assert plain.keys() == split_run.keys()
    for k in plain:
        assert plain[k][0] == split_run[k][0] and math.isclose(plain[k][1], split_run[k][1], rel_tol=1e-12)
