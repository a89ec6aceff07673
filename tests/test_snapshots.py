"""Parsing, validation and heat scoring on hand-built messages."""

import json

import pytest

from heatlens.operators import batches as B
from heatlens.operators import snapshots as S
from tests.helpers import BASE, messages_df, scenario_df, snapshot

EXPECTED = {  # seq: raw_heat, heat_delta, decay, total_heat, comment_total
    1: (67, 0, 1.0, 67.0, 4),
    2: (23, 0, 1.0, 23.0, 2),
    3: (83, 16, 0.967216, 96.278936, 6),
    4: (24, 1, 1.0, 25.0, 2),
    5: (75, -8, 0.367879, 19.590958, 6),
    6: (87, 12, 0.135335, 23.774170, 6),
    7: (0, 0, 1.0, 0.0, 0),
    8: (23, -1, 2.718282, 61.520482, 2),
}


@pytest.mark.parametrize("rows_per_split", [1_000_000, 1])
def test_scores_match_the_worked_scenario(spark, rows_per_split):
    rows = {r.seq: r for r in S.scored_snapshots(scenario_df(spark), rows_per_split).collect()}
    assert set(rows) == set(EXPECTED)
    for seq, (raw, delta, decay, total, comments) in EXPECTED.items():
        r = rows[seq]
        assert (r.raw_heat, r.heat_delta, r.comment_total) == (raw, delta, comments)
        assert r.decay == pytest.approx(decay, abs=1e-6)
        assert r.total_heat == pytest.approx(total, abs=1e-6)


def test_latest_keeps_last_arrival_even_when_older(spark):
    latest = {r.id: r.seq for r in S.latest_heat(scenario_df(spark)).collect()}
    assert latest == {"A": 6, "B": 8, "C": 7}


def test_whole_batch_legacy_totals(spark):
    scored = S.score(S.valid_rows(scenario_df(spark), extra=("arrival_ts",)))
    comments = {r.batch_start.hour: r.comment_total for r in B.batch_comment_total(scored).collect()}
    assert comments == {0: 6, 1: 8, 2: 12, 3: 2}
    prod = {r.batch_start.hour: r.heat_product for r in B.batch_heat_product(scored).collect()}
    assert prod == {0: 1541, 1: 0, 2: 0, 3: 46}
    total = {r.batch_start.hour: r.total_heat for r in B.batch_total_heat(scored).collect()}
    assert total == {0: 1541, 1: 17, 2: 4, 3: 45}


def test_wrapping_product(spark):
    df = spark.createDataFrame([(1, 1, 100000), (1, 2, 100000), (1, 3, -7)], "g int, seq long, v long")
    out = B.wrapped_products(df, ["g"], ["v"], fan_in=2).collect()
    assert out[0].v == -1280523264


def test_wrapping_product_tree_equals_flat_fold(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randrange(3), s, rnd.randrange(-2**31, 2**31)) for s in range(500)]
    df = spark.createDataFrame(rows, "g int, seq long, v long")
    got = {r.g: r.v for r in B.wrapped_products(df, ["g"], ["v"], fan_in=4).collect()}
    for g in {r[0] for r in rows}:
        acc = 1
        for gg, _, v in rows:
            if gg == g:
                acc = ((acc * v + 2**31) % 2**32) - 2**31
        assert got[g] == acc


VALID_VALUES = {"12": 12, '"12"': 12, '"+5"': 5, '"-3"': -3, '"007"': 7}
INVALID_VALUES = ['" 12"', '"12\\n"', '"12.0"', '"1e3"', '""', '"2147483648"', '"１２"', "null", "12.0"]


def _message_with_counter(raw_text):
    base = json.loads(snapshot("A", 0, (10, 5, 2, 3, 1, 4, 6, 2, 1)))
    base["awaiting"] = "@@"
    return json.dumps(base, ensure_ascii=False).replace('"@@"', raw_text)


def test_strict_counter_validation(spark):
    rows = [(i + 1, _message_with_counter(v), 0) for i, v in enumerate([*VALID_VALUES, *INVALID_VALUES])]
    df = messages_df(spark, rows)
    valid = {r.seq: r.awaiting for r in S.valid_snapshots(df).collect()}
    rejects = {r.seq: r.reason for r in S.snapshot_rejects(df).collect()}
    for i, (text, n) in enumerate(VALID_VALUES.items()):
        assert valid[i + 1] == n, text
    for j, text in enumerate(INVALID_VALUES):
        assert rejects[len(VALID_VALUES) + j + 1] == "bad_counter", text


def test_reject_reasons_and_ids(spark):
    good = json.loads(snapshot("A", 0, (1,) * 9))
    def variant(**kw):
        d = dict(good)
        for k, v in kw.items():
            if v is KeyError:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d)
    cut = snapshot("A", 0, (1,) * 9)[:40]
    cases = [
        (1, variant(time=(BASE + 5) * 1000), "bad_time"),
        (2, variant(id=KeyError), "bad_id"),
        (3, variant(id=""), "bad_id"),
        (4, json.dumps({**{k: v for k, v in good.items() if k != "id"}, "ID": "A"}), "bad_id"),
        (5, variant(id=1), None),
        (6, variant(crawler="x", title=KeyError, score=KeyError), None),
        (7, cut, "not_object"),
        (8, "null", "not_object"),
        (9, "[" + snapshot("A", 0, (1,) * 9) + "]", "not_object"),
        (10, "", "not_object"),
        (11, None, "not_object"),
        (12, variant(id=1.5), "bad_id"),
        (13, variant(id=True), "bad_id"),
        (14, snapshot("A", 0, (1,) * 9) + " trailing", "not_object"),
    ]
    df = messages_df(spark, [(s, v, 0) for s, v, _ in cases])
    rejects = {r.seq: r.reason for r in S.snapshot_rejects(df).collect()}
    valid = {r.seq: r for r in S.valid_snapshots(df).collect()}
    for seq, _, reason in cases:
        if reason is None:
            assert seq in valid and seq not in rejects
        else:
            assert rejects.get(seq) == reason, seq
    assert valid[5].id == "1"
    assert valid[6].title is None and valid[6].score is None


def test_copies_count_once(spark):
    v = snapshot("A", 0, (1,) * 9)
    df = messages_df(spark, [(1, v, 0), (1, v, 0), (2, snapshot("A", 10, (2,) * 9), 0)])
    rows = S.scored_snapshots(df).orderBy("seq").collect()
    assert [r.seq for r in rows] == [1, 2]
    assert rows[1].heat_delta == 23


def test_encoded_record(spark):
    latest = S.latest_heat(messages_df(spark, [(1, snapshot("A", 0, (10, 5, 2, 3, 1, 4, 6, 2, 1), title="动画 A"), 0)]))
    rec = S.encode_records(latest).first()
    assert rec.row_key == "A"
    assert json.loads(rec.json) == {"title": "动画 A", "score": "8.50", "awaiting": "10", "watching": "5",
                                    "seen": "2", "comment_count": "4", "total_heat": "67.000000"}
    assert list(json.loads(rec.json)) == ["title", "score", "awaiting", "watching", "seen",
                                          "comment_count", "total_heat"]


def test_encoded_record_leaves_out_nulls(spark):
    df = messages_df(spark, [(1, snapshot("A", 0, (1,) * 9, title=None, score=None), 0)])
    rec = json.loads(S.encode_records(S.latest_heat(df)).first().json)
    assert "title" not in rec and "score" not in rec


def test_message_parsed_once(spark):
    df = messages_df(spark, [(1, snapshot("A", 0, (1,) * 9), 0)])
    plan = S.valid_snapshots(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") + plan.count("JsonToStructs") == 1


def test_unknown_title_keeps_null_last_title(spark):
    from heatlens.operators.quality import unknown_snapshot_titles
    titles = spark.createDataFrame([("B", "b")], "title_id string, name string")
    df = messages_df(spark, [(1, snapshot("A", 0, (1,) * 9, title="old"), 0),
                             (2, snapshot("A", 5, (1,) * 9, title=None), 0)])
    row = unknown_snapshot_titles(S.valid_snapshots(df), titles).first()
    assert (row.id, row.messages, row.first_seq, row.last_seq, row.last_title) == ("A", 2, 1, 2, None)
