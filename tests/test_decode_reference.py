"""Spark decoding and the message audits against a plain-Python decoder, message by message."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import reference_decoder as ref
from citypulse.feeds import FEED_ORDER, FEEDS
from citypulse.operators import quality
from citypulse.operators.messages import decode_payloads
from citypulse.sources.tables import read_table

TOPIC_FEED = {FEEDS[t].topic: FEEDS[t] for t in FEED_ORDER}


def folders():
    from conftest import data_root

    return [str(data_root() / "sf0.01"), str(data_root() / "odd")]


def messages(spark, folder):
    return read_table(spark, folder, "feed_messages")


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("table", FEED_ORDER)
def test_decode_matches_python_decoder(spark, folder, table):
    feed = FEEDS[table]
    m = messages(spark, folder).where(F.col("topic") == feed.topic)
    got = {(r.partition, r.offset): tuple(r)[2:]
           for r in decode_payloads(m, feed.schema, keep=["partition", "offset"]).collect()}
    for r in m.select("partition", "offset", "value").collect():
        assert got[(r.partition, r.offset)] == ref.decode(r.value, feed.schema), (r.partition, r.offset)


def python_audit(rows):
    out = defaultdict(lambda: defaultdict(int))
    pairs = defaultdict(set)
    for r in rows:
        a = out[r.topic]
        a["n_messages"] += 1
        value = None if r.value is None else bytes(r.value)
        a["n_tombstones"] += value is None
        obj = None
        if value is not None:
            try:
                obj = json.loads(value.decode("utf-8"))
            except (ValueError, UnicodeDecodeError):
                obj = None
            a["n_undecodable"] += not isinstance(obj, dict)
        feed = TOPIC_FEED.get(r.topic)
        if feed is not None:
            rec = dict(zip(feed.columns, ref.decode(value, feed.schema)))
            a["n_null_id"] += rec["id"] is None
            a["n_null_timestamp"] += rec["timestamp"] is None
        pairs[r.topic].add((None if r.key is None else bytes(r.key), value))
    for topic, a in out.items():
        a["n_duplicates"] = a["n_messages"] - len(pairs[topic])
    return out


@pytest.mark.parametrize("folder", folders())
def test_message_quality_report_matches_python(spark, folder):
    m = messages(spark, folder)
    want = python_audit(m.collect())
    got = {r.topic: r.asDict() for r in quality.message_quality_report(m).collect()}
    assert set(got) == set(want)
    for topic, a in want.items():
        for k in ["n_messages", "n_tombstones", "n_undecodable", "n_null_id", "n_null_timestamp", "n_duplicates"]:
            assert got[topic][k] == a[k], (topic, k)


@pytest.mark.parametrize("folder", folders())
def test_payload_field_drift_matches_python(spark, folder):
    m = messages(spark, folder)
    want = defaultdict(list)
    for r in m.where(F.col("topic").isin(*TOPIC_FEED)).collect():
        try:
            obj = json.loads(bytes(r.value).decode("utf-8")) if r.value is not None else None
        except (ValueError, UnicodeDecodeError):
            obj = None
        if isinstance(obj, dict):
            for name in obj:
                if name not in TOPIC_FEED[r.topic].columns:
                    want[(r.topic, name)].append(r.timestamp)
    got = {(r.topic, r.field): r for r in quality.payload_field_drift(m).collect()}
    assert set(got) == set(want)
    for k, times in want.items():
        assert got[k].n_messages == len(times)
        assert (got[k].first_arrival, got[k].last_arrival) == (min(times), max(times))


@pytest.mark.parametrize("folder", folders())
def test_late_arrival_report_matches_python(spark, folder):
    m = messages(spark, folder)
    lags = defaultdict(list)
    for r in m.where(F.col("topic").isin(*TOPIC_FEED)).collect():
        feed = TOPIC_FEED[r.topic]
        ts = dict(zip(feed.columns, ref.decode(r.value, feed.schema)))["timestamp"]
        if ts is not None:
            arrival = r.timestamp.replace(tzinfo=None) if r.timestamp.tzinfo else r.timestamp
            lags[r.topic].append((arrival - ts) / dt.timedelta(seconds=1))
    got = {r.topic: r for r in quality.late_arrival_report(m).collect()}
    assert set(got) == set(lags)
    for topic, xs in lags.items():
        g = got[topic]
        assert g.n_messages == len(xs)
        assert g.n_late == sum(x > 120 for x in xs) and g.n_early == sum(x < 0 for x in xs)
        assert abs(g.max_lag_seconds - max(xs)) < 1e-6
        assert abs(g.mean_lag_seconds - sum(xs) / len(xs)) < 1e-6
