"""JSON messages: decoding against a plain-Python decoder of the same rules,
rejection reasons, encoding round trips and unscored positions."""

from __future__ import annotations

import datetime
import json
import math

import pytest

from riskloom.plans import messaging as mg
from riskloom.schema import APPLICATION_FIELDS, DOUBLE_NUMERICS, INTEGER_NUMERICS, MESSAGE_SCHEMA
from riskloom.sources import messages as msg


def plain_decode(body):
    """(fields or None, reason or None) by the decoding rules, in plain Python."""
    if body is None or body.strip(" \t\r\n") == "":
        return None, "empty"
    specials = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}
    try:
        obj = json.loads(body, parse_constant=lambda c: specials[c])
    except ValueError:
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "malformed"
    out = {}
    for f in APPLICATION_FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif f in INTEGER_NUMERICS or f == "Default":
            if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
                return None, "type"
            out[f] = v
        elif f in DOUBLE_NUMERICS:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return None, "type"
            out[f] = float(v)
        elif isinstance(v, str):
            out[f] = v
        else:
            return None, "type"
    return out, None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decoding_matches_plain_decoder(spark, scale):
    from conftest import data_dir

    folder = data_dir(scale)
    raw = spark.read.parquet(f"{folder}/application_messages.parquet").collect()
    decoded = {(r.seq, r.offset, r.partition): r for r in mg.decode_application_messages_job(spark, folder).collect()}
    rejects = mg.quarantine_bad_messages_job(spark, folder).collect()
    expected_reasons = {}
    for r in raw:
        fields, reason = plain_decode(r.value)
        got = decoded[(r.seq, r.offset, r.partition)]
        assert got.corrupt == (fields is None), r.value
        if fields is None:
            assert all(got[f] is None for f in APPLICATION_FIELDS)
            expected_reasons[reason] = expected_reasons.get(reason, 0) + 1
        else:
            for f in APPLICATION_FIELDS:
                assert same(got[f], fields[f]), (f, got[f], fields[f])
    got_reasons = {}
    for r in rejects:
        got_reasons[r.reason] = got_reasons.get(r.reason, 0) + 1
    assert got_reasons == expected_reasons


def test_made_up_bodies(spark):
    # Invented message bodies covering each decoding rule.
    bodies = [None, "", "  ", "{}", "[]", "null", "ping", '{"Age": 37}', '{"Age": "37"}', '{"Age": 37.5}',
              '{"Age": 3000000000}', '{"InterestRate": "NaN"}', '{"InterestRate": NaN}', '{"InterestRate": 7}',
              '{"Age": 1} trailing', '{"Age": 1', '{"LoanID": "a\\u00e9", "Education": " PhD "}',
              '<html><body>502 Bad Gateway</body></html>', '{"Default": null, "Extra": [1, 2]}']
    ts = datetime.datetime(2025, 3, 9, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(i, 0, i, ts, b) for i, b in enumerate(bodies)], MESSAGE_SCHEMA)
    decoded = {r.seq: r for r in msg.decode_messages(df).collect()}
    reasons = {r.seq: r.reason for r in msg.quarantine_messages(df).collect()}
    for i, b in enumerate(bodies):
        fields, reason = plain_decode(b)
        if b in ('{"Age": 1} trailing', '{"InterestRate": "NaN"}'):
            fields, reason = None, ("malformed" if "trailing" in b else "type")
        assert decoded[i].corrupt == (fields is None), b
        assert reasons.get(i) == reason, b
        if fields:
            for f in APPLICATION_FIELDS:
                assert same(decoded[i][f], fields[f]), (b, f)


def test_encoding_round_trips_exactly(spark, odd):
    from riskloom.sources.tables import read_loan_history

    history = read_loan_history(spark, odd)
    encoded = msg.encode_applications(history)
    again = msg.decode_messages(encoded.selectExpr("seq", "0 AS partition", "seq AS offset",
                                                   "CAST(NULL AS TIMESTAMP) AS ts", "value"))
    assert again.where("corrupt").count() == 0
    original = {r.seq: r for r in history.collect()}
    for r in again.collect():
        for f in APPLICATION_FIELDS:
            assert same(r[f], original[r.seq][f]), (f, r[f], original[r.seq][f])
    for v in encoded.limit(50).collect():
        assert set(json.loads(v.value, parse_constant=float).keys()) == set(APPLICATION_FIELDS)


def test_published_history_has_one_message_per_record(spark, small):
    published = mg.publish_history_messages_job(spark, small)
    history = spark.read.parquet(f"{small}/loan_history.parquet")
    assert published.count() == history.count() == published.select("seq").distinct().count()
    assert published.columns == ["seq", "value"]


def test_unscored_positions_account_for_every_message(spark, small):
    unscored = mg.unscored_messages_job(spark, small)
    messages = spark.read.parquet(f"{small}/application_messages.parquet")
    log = spark.read.parquet(f"{small}/prediction_log.parquet")
    distinct = messages.select("seq").distinct()
    found = distinct.join(log.select("seq").distinct(), "seq").count()
    assert distinct.count() == found + unscored.count()
    assert unscored.select("seq").distinct().count() == unscored.count()


def test_invalid_categories_are_dropped(spark, small):
    from riskloom.schema import CATEGORICALS

    kept = mg.drop_invalid_categories_job(spark, small)
    vocab = {}
    from riskloom.plans.features import category_vocabularies_job

    for r in category_vocabularies_job(spark, small).collect():
        vocab.setdefault(r.column, set()).add(r.level)
    rows = kept.collect()
    assert rows
    for r in rows:
        for c in CATEGORICALS:
            assert r[c] in vocab[c]


@pytest.mark.parametrize("block", [7, 1 << 22])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lateness_profile_matches_sql(spark, scale, block):
    from conftest import assert_matches_sql, data_dir
    from riskloom.sources.tables import read_application_messages

    folder = data_dir(scale)
    out = mg.message_lateness_profile(read_application_messages(spark, folder), block)
    assert_matches_sql(out, folder, mg.MESSAGE_LATENESS_PROFILE_SQL)
