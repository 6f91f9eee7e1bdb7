"""Incident events and message deduplication on streams, also across a stop."""

from __future__ import annotations

import json

import pytest
from conftest import data_dir, rows_of

from roadcast.streaming.deduplicate import deduplicated_messages_job
from roadcast.streaming.messages import backfill_feeds, backfill_report

SNAPSHOT = "id STRING, publish_time BIGINT, severity STRING"
MINUTE = 60_000_000
MORNING = 29_000_000          # minutes since the epoch


def plain(value):
    """A message without absent, null and empty parts."""
    if isinstance(value, dict):
        found = {k: plain(v) for k, v in value.items()}
        return {k: v for k, v in found.items() if v not in (None, [], {})}
    return [plain(v) for v in value] if isinstance(value, list) else value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_message_is_passed_on_once(spark, folder):
    envelope = ("subscription_name", "message_id", "publish_time", "attributes")
    want = {}
    for source in ("incident_snapshots", "weather_observations"):
        for row in rows_of(data_dir(folder), source):
            want[source, row["message_id"]] = (row["publish_time"], plain(
                {k: v for k, v in row.items() if k not in envelope}))
    got = deduplicated_messages_job(spark, data_dir(folder)).collect()
    assert len(got) == len(want)
    assert {(r.source, r.message_id): (r.publish_time, plain(json.loads(r.message))) for r in got} == want


def test_backfills_report_their_messages(spark, small_dir, tmp_path):
    got = backfill_feeds(spark, small_dir, out_dir=f"{tmp_path}/out").groupBy("source").count().collect()
    report = backfill_report(spark, f"{tmp_path}/out").collect()
    assert {r.source: r.messages for r in report} == {r.source: r["count"] for r in got}
    assert len(report) == 3 and all(r.messages > 0 for r in report)


def test_backfilled_topics_are_compressed(spark, small_dir, tmp_path):
    sent = backfill_feeds(spark, small_dir, out_dir=f"{tmp_path}/out")
    characters = sent.selectExpr("sum(length(message))").first()[0]
    assert sum(file.stat().st_size for file in tmp_path.rglob("part-*")) < characters / 2
