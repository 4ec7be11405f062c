"""Streaming jobs: the final answer equals the batch answer whatever the arrival order,
across restarts, without repeated or lost rows."""

import os
import tempfile

import duckdb
import pytest

from lumen.streaming import chat as cs
from tests.oracle import compare


def _split_log(src_dir: str, parts: int = 3) -> tuple[str, str]:
    """A stream folder that will receive the log in ``parts`` files, newest rows first, and a
    folder holding the whole log for the batch answer."""
    stream_dir = tempfile.mkdtemp(prefix="lumen-stream-")
    whole_dir = tempfile.mkdtemp(prefix="lumen-whole-")
    con = duckdb.connect()
    src = os.path.join(src_dir, "chat_requests.parquet")
    con.execute(f"COPY (SELECT * FROM '{src}') TO '{whole_dir}/chat_requests.parquet' (FORMAT PARQUET)")
    n = con.execute(f"SELECT count(*) FROM '{src}'").fetchone()[0]
    return stream_dir, whole_dir, n, con, src


def _deliver(con, src, stream_dir, n, part, parts, newest_first=True):
    lo, hi = part * n // parts, (part + 1) * n // parts
    order = "received_at DESC, request_id" if newest_first else "received_at, request_id DESC"
    con.execute(
        f"COPY (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {order}) - 1 AS k FROM '{src}') "
        f"WHERE k >= {lo} AND k < {hi}) TO '{stream_dir}/chat_requests_{part}.parquet' (FORMAT PARQUET)"
    )


@pytest.mark.parametrize(
    "job,sql",
    [
        (cs.display_latest_state, cs.DISPLAY_LATEST_STATE_SQL),
        (cs.chat_sessions, cs.CHAT_SESSIONS_SQL),
        (cs.display_feed, cs.DISPLAY_FEED_SQL),
        (cs.hourly_intent_counts, cs.HOURLY_INTENT_COUNTS_SQL),
    ],
    ids=["latest_state", "sessions", "feed", "hourly"],
)
def test_stream_in_reverse_order_with_restarts_equals_batch(spark, sf001, job, sql):
    stream_dir, whole_dir, n, con, src = _split_log(sf001)
    for part in range(3):
        _deliver(con, src, stream_dir, n, part, 3)
        result = job(spark, stream_dir)
    ok, msg = compare(result, sql, whole_dir)
    assert ok, msg
    # a restart with nothing new changes nothing
    again = job(spark, stream_dir)
    ok, msg = compare(again, sql, whole_dir)
    assert ok, msg


def test_hourly_counts_in_arrival_order_with_restarts_equal_batch(spark, sf001):
    stream_dir, whole_dir, n, con, src = _split_log(sf001)
    for part in range(3):
        _deliver(con, src, stream_dir, n, part, 3, newest_first=False)
        result = cs.hourly_intent_counts(spark, stream_dir)
    ok, msg = compare(result, cs.HOURLY_INTENT_COUNTS_SQL, whole_dir)
    assert ok, msg


def test_odd_rows_stream_equals_batch(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    stream_dir, whole_dir, n, con, src = _split_log(odd)
    for part in range(2):
        _deliver(con, src, stream_dir, n, part, 2)
        result = cs.display_feed(spark, stream_dir)
    ok, msg = compare(result, cs.DISPLAY_FEED_SQL, whole_dir)
    assert ok, msg


def test_a_batch_opens_only_the_days_it_touches(spark, scratch):
    """Two days of requests made up for the test; the second batch moves a request from one day to another."""
    body = lambda day: f'{{"timestamp":"{day}T23:50:00Z","result":{{"parameters":{{"vehicles":"vehicles"}}}}}}'
    rows = [(f"r{i}", "s", 10 + i, body(f"2026-01-0{1 + i % 2}"), f"2026-01-0{1 + i % 2}") for i in range(6)]
    change = lambda rows, n: spark.createDataFrame([(*r, True, n) for r in rows], cs._CHANGE)
    run = cs.daily_batch(scratch, lambda parsed: parsed.groupBy("session_id.day").count())
    run(change(rows, 1), 0)
    later = [("r9", "s", 99, body("2026-01-02"), "2026-01-02", True, 1), ("r1", None, None, None, "2026-01-02", False, 2)]
    run(spark.createDataFrame(later, cs._CHANGE), 1)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/batch=1").collect()] == [("2026-01-02", 3)]
    plan = cs.stored_days(spark, f"{scratch}/history", ["2026-01-02"])._jdf.queryExecution().executedPlan().toString()
    assert "day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_streams_read_a_folder_of_part_files(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/chat_requests.parquet")
    log.repartition(3).write.parquet(f"{scratch}/chat_requests.parquet")
    found = {tuple(r) for r in cs.hourly_intent_counts(spark, scratch).collect()}
    assert found == {tuple(r) for r in cs.hourly_intent_counts(spark, sf001).collect()} and found
    log.limit(1).selectExpr("'new' request_id", "session_id", "body", "received_at").select(log.columns).write.mode("append").parquet(f"{scratch}/chat_requests.parquet")
    assert cs.hourly_intent_counts(spark, scratch).agg({"requests": "sum"}).first()[0] == sum(r[2] for r in found) + 1


def test_display_streams_read_a_folder_of_part_files(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/chat_requests.parquet").repartition(2).write.parquet(f"{scratch}/chat_requests.parquet")
    for stream in (cs.display_feed, cs.display_latest_state):
        found = {tuple(r) for r in stream(spark, scratch).collect()}
        assert found == {tuple(r) for r in stream(spark, sf001).collect()} and found
