"""Published messages keep their order and survive a stopped run."""

import os

import pytest
from driftwatch.sources import topics


def by_topic(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r["topic"], r["position"])):
        found.setdefault(r["topic"], []).append((r["position"], r["value"]))
    return found


def test_messages_keep_their_order_after_a_stop(spark, scratch, monkeypatch):
    rows = [(f"t{i % 3}", i, f'{{"at1":{i}}}') for i in range(100)] + [("big", i, str(i)) for i in range(200)]
    messages = spark.createDataFrame(rows, "topic string, nth int, value string").repartition(7)
    expected = {}
    for topic, _, value in sorted(rows):
        expected.setdefault(topic, []).append((len(expected.get(topic, [])), value))
    sent, send = [], topics._send

    def stops(part, path, kafka):
        send(part, path, kafka)
        sent.append(path)
        if len(sent) == 3:  # written but not confirmed
            raise OSError("stopped")

    monkeypatch.setattr(topics, "_send", stops)
    with pytest.raises(OSError):
        topics.publish(messages, ["nth"], scratch, part_rows=40)
    assert sum(map(len, by_topic(topics.read_messages(spark, scratch).collect()).values())) == 180
    again = topics.publish(messages.limit(0), ["nth"], scratch, part_rows=40)
    assert by_topic(topics.read_messages(spark, scratch).collect()) == expected == by_topic(again.collect())
    assert len(sent) == 6
    topics.publish(messages, ["nth"], scratch, part_rows=40)
    assert len(sent) == 6


def test_nothing_to_publish(spark, scratch):
    nothing = spark.createDataFrame([], "topic string, nth int, value string")
    assert topics.publish(nothing, ["nth"], scratch).count() == topics.read_messages(spark, scratch).count() == 0
