"""A message counts only if it is exactly one JSON object."""

import json

import pytest
from heatlens.operators import quality, snapshots, store
from tests.helpers import messages_df, snapshot

GOOD = snapshot("A", 0, range(9))
LONG_ID = "1" * 41

CASES = [
    (GOOD, None), (f" {GOOD}\n", None), (GOOD.replace('"A"', LONG_ID), None),
    (f"{GOOD} {GOOD}", "not_object"), (GOOD + "{}", "not_object"), (f"{GOOD},{GOOD}", "not_object"), (GOOD + "}", "not_object"),
    (GOOD.replace('"', "'"), "not_object"), (f"[{GOOD}]", "not_object"), ("NaN", "not_object"), ("null", "not_object"),
    ("", "not_object"), (None, "not_object"), ('{"id": NaN}', "not_object"), ("{}", "bad_id"), (GOOD.replace('"A"', "1e3"), "bad_id"),
    (GOOD + "]", "not_object"), (GOOD + "] junk", "not_object"), (GOOD + '],[{"id":"b"}', "not_object"), (GOOD + "/**/", "not_object"),
    (GOOD.replace('"A"', "5.0"), "bad_id"), (GOOD.replace('"A"', "100.00"), "bad_id"), (GOOD.replace('"A"', "100"), None),
]


@pytest.mark.parametrize("wrapped", [False, True])
def test_reasons(spark, wrapped):
    table = messages_df(spark, [(i, value, 0) for i, (value, _) in enumerate(CASES)])
    found = snapshots.classified_messages(table).where("seq >= 0" if wrapped else "true").collect()
    assert {r.seq: r.reason for r in found} == {i: reason for i, (_, reason) in enumerate(CASES)}
    assert {r.seq: r.id for r in found}[2] == LONG_ID


def test_ids_keep_their_text(spark):
    ids = ["5.0", "100.00", "1e2", "1E+2", "-7", LONG_ID, "12345678901234567890", "true"]
    table = messages_df(spark, [(i, GOOD.replace('"A"', text), 0) for i, text in enumerate(ids)])
    assert {r.seq: r.id for r in snapshots.parsed_snapshots(table).collect()} == dict(enumerate(ids))


def test_stored_records_are_one_object(spark):
    record = json.dumps({k: "1" for k in ("title", "score", "awaiting", "watching", "seen", "comment_count", "total_heat")})
    texts = [record, record + "]", record + "],[{}", record + "{}", f"[{record}]"]
    rows = spark.createDataFrame([(str(i), t, None) for i, t in enumerate(texts)], "row_key string, json string, cell_ts timestamp")
    assert {r.row_key: r.is_record for r in store.decode_records(rows).collect()} == {str(i): i == 0 for i in range(len(texts))}
    assert {r.row_key for r in store.malformed_records(rows).collect()} == {"1", "2", "3", "4"}


def test_repeated_keys_count_once(spark):
    # Made-up messages with keys repeated at both levels.
    values = ['{"a": 1, "a": null, "b": {"c": 1, "c": 2}}', '{"a": 1, "b": null}', '{"a": 1}}', json.dumps([{"a": 1}])]
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    found = {r.key_name: (r.present, r.nulls) for r in quality.json_key_coverage(rows).collect()}
    assert found == {"a": (2, 1), "b": (2, 1)}
