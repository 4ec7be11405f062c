"""Chat-log streams: latest display state, hourly intent counts, conversations and the display feed.

Each job reads the request log as a file stream, runs until it has caught up, and
returns the final answer, which equals the batch answer over all rows whatever the
arrival order: a request_id belongs to its earliest received row even when that row
arrives last.

Keyed state remembers which row of each request counts. What counts is stored by the UTC day
of its event time, and a micro-batch works out anew only the days it touches, from their own
rows. So it reads as much after a year as after a week. A day's answers are parts of the whole:
a last read joins them over midnight. Checkpoints, stored rows and answers live under the
shared folder, so a restarted job resumes without repeating or losing rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lumen.operators import chat as ch
from lumen.session import work_path
from lumen.sources.stages import path_exists
from lumen.sources.tables import stream_table
from lumen.streaming.sinks import run_until_caught_up

#: Stands for the day of requests without a usable event time.
NO_DAY = "0000-00-00"

_CHANGE = "request_id string, session_id string, arrived bigint, body string, day string, counts boolean, change bigint"
_STATE = "arrived bigint, body string, day string, changes bigint"


def event_day() -> Column:
    """The UTC day of a raw request's event time, as text."""
    stated = F.try_to_timestamp(F.get_json_object(F.col("body"), "$.timestamp"))
    return F.coalesce(F.date_format(stated, "yyyy-MM-dd"), F.lit(NO_DAY))


def _keep_earliest(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a request's new rows change: the row that counts now, and the day that loses the one before.

    ``change`` numbers a request's changes, so that the last one holds.
    """
    rank = lambda arrived, body: (arrived, body is not None, body or "")
    rows = pd.concat(list(frames)).itertuples()
    first = min(rows, key=lambda r: rank(r.arrived, r.body))
    arrived, body, day, changes = state.get if state.exists else (None, None, None, 0)
    if changes and rank(arrived, body) <= rank(first.arrived, first.body):
        return
    out = [(key[0], first.session_id, first.arrived, first.body, first.day, True, changes + 1)]
    if changes and day != first.day:
        out.append((key[0], None, None, None, day, False, changes + 1))
    state.update((int(first.arrived), first.body, first.day, changes + 1))
    yield pd.DataFrame(out, columns=[c.split()[0] for c in _CHANGE.split(", ")])


def counted_requests(raw: DataFrame) -> DataFrame:
    """The stream of changes to what counts. Its state holds one row for each request."""
    dated = raw.select("request_id", "session_id", F.unix_micros("received_at").alias("arrived"), "body", event_day().alias("day"))
    return dated.groupBy("request_id").applyInPandasWithState(_keep_earliest, _CHANGE, _STATE, "append", GroupStateTimeout.NoTimeout)


def stored_days(spark: SparkSession, history: str, days: list[str]) -> DataFrame:
    """The raw requests that count on ``days``; only those days' files are opened."""
    changes = spark.read.schema(f"{_CHANGE}, batch bigint").parquet(history).where(F.col("day").isin(days))
    row = F.struct("session_id", F.timestamp_micros("arrived").alias("received_at"), "body", "counts")
    last = changes.groupBy("day", "request_id").agg(F.max_by(row, "change").alias("r")).where("r.counts")
    return last.select("day", "request_id", "r.session_id", "r.received_at", "r.body")


def daily_batch(base: str, compute: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch body: stores a batch's changes by day and works out the answers of the days they touch.

    ``compute`` gets those days' parsed requests, with a ``session_id`` that also holds the
    day, and returns answers with their ``day``. A replayed batch replaces what it wrote before.
    """

    def run(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        days = [r.day for r in batch.select("day").distinct().collect()]
        if days:
            dated = batch.withColumn("batch", F.lit(number)).write.partitionBy("day", "batch").mode("overwrite")
            dated.option("partitionOverwriteMode", "dynamic").parquet(f"{base}/history")
            parsed = ch.parse_bodies(stored_days(spark, f"{base}/history", days)).where(F.col("reason").isNull())
            compute(parsed.withColumn("session_id", F.struct("day", "session_id"))).write.mode("overwrite").parquet(f"{base}/out/batch={number}")
            spark.createDataFrame([(d,) for d in days], "day string").write.mode("overwrite").parquet(f"{base}/days/batch={number}")
        batch.unpersist()

    return run


def _answers(spark: SparkSession, tables_dir: str, name: str, compute: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Runs a stream until it has caught up, and returns each day's latest answers."""
    base = work_path(spark, "streams", name, hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16])
    changes = counted_requests(stream_table(spark, tables_dir, "chat_requests"))
    run_until_caught_up(changes.writeStream.foreachBatch(daily_batch(base, compute)), base + "/checkpoint")
    if not path_exists(spark, f"{base}/days"):
        return spark.createDataFrame([], schema)
    last = spark.read.parquet(f"{base}/days").groupBy("day").agg(F.max("batch").alias("batch"))
    return spark.read.schema(f"{schema}, day string, batch int").parquet(f"{base}/out").join(last, ["day", "batch"]).drop("day", "batch")


def _by_day(answers: DataFrame) -> DataFrame:
    return answers.withColumns({"day": F.col("session_id.day"), "session_id": F.col("session_id.session_id")})


def display_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, the latest gallery state (NULL after a clear)."""
    schema = "session_id string, gallery string, updated_ts timestamp, request_id string"
    days = _answers(spark, tables_dir, "display_latest_state", lambda rows: _by_day(ch.latest_display(ch.gallery_replies(rows))), schema)
    return ch.latest_display(days.withColumnRenamed("updated_ts", "event_ts"))


def hourly_intent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct sessions per UTC event hour and intent, retries counted once.

    An hour lies within one day, so late requests are counted and a wrong timestamp in the
    future affects its own hour alone.
    """
    schema = "window_start timestamp, intent string, requests bigint, sessions bigint"
    count = lambda rows: ch.hourly_counts(rows).withColumn("day", F.date_format("window_start", "yyyy-MM-dd"))
    return _answers(spark, tables_dir, "hourly_intent_counts", count, schema)


def chat_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Conversations per chat session split by more than 30 minutes of silence.

    A late request can join or split conversations of its day; those that go on over
    midnight are joined at the end.
    """
    schema = "session_id string, start_ts timestamp, end_ts timestamp, requests bigint, intents array<string>"
    days = _answers(spark, tables_dir, "chat_sessions", lambda rows: _by_day(ch.sessionize(rows, gap_minutes)), schema)
    return ch.join_conversations(days, gap_minutes)


def display_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, the gallery updates pushed to the screen (non-empty changes only).

    A day's feed begins with its first gallery, which goes if the day before ended with the same.
    """
    schema = "session_id string, seq bigint, event_ts timestamp, request_id string, gallery string"
    days = _answers(spark, tables_dir, "display_feed", lambda rows: _by_day(ch.display_feed(ch.gallery_replies(rows))), schema)
    return ch.display_feed(days.withColumn("cleared", F.lit(False)))


# ---------------------------------------------------------------- the batch answers in SQL (DuckDB), checked by the tests

_REPLIES_CTE = """
first AS (SELECT * FROM chat_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, body) = 1),
parsed AS (
  SELECT request_id, session_id, received_at,
    try_cast(json_extract_string(body, '$.timestamp') AS TIMESTAMPTZ) AS event_ts,
    json_extract_string(body, '$.result.metadata.intentName') AS intent,
    json_transform(json_extract(body, '$.result.parameters'), '"MAP(VARCHAR, VARCHAR)"') AS parameters
  FROM first WHERE json_valid(body) AND json_type(json_extract(body, '$.result.parameters')) = 'OBJECT'),
m AS (SELECT *, CASE
    WHEN parameters['pathway'] = 'roads' THEN 0 WHEN parameters['vehicles'] = 'vehicles' THEN 1
    WHEN parameters['crossing'] = 'crossing' THEN 2 WHEN parameters['buildings'] = 'buildings' THEN 3
    WHEN parameters['null'] = 'clear' THEN 4 END AS r FROM parsed),
replies AS (SELECT request_id, session_id, event_ts, ['pathway', 'vehicles', 'crossing', 'buildings', NULL][r + 1] AS gallery,
                   r = 4 AS cleared FROM m WHERE r IS NOT NULL)
"""

DISPLAY_LATEST_STATE_SQL = f"""
WITH {_REPLIES_CTE}
SELECT session_id, gallery, event_ts AT TIME ZONE 'UTC' AS updated_ts, request_id FROM replies
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_ts DESC NULLS LAST, request_id DESC) = 1
"""

HOURLY_INTENT_COUNTS_SQL = f"""
WITH {_REPLIES_CTE}
SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS window_start, intent,
       count(*) AS requests, count(DISTINCT session_id) AS sessions
FROM parsed WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

CHAT_SESSIONS_SQL = f"""
WITH {_REPLIES_CTE},
o AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS n
      FROM parsed WHERE event_ts IS NOT NULL WINDOW w AS (PARTITION BY session_id ORDER BY event_ts, request_id)),
c AS (SELECT *, sum(n) OVER (PARTITION BY session_id ORDER BY event_ts, request_id ROWS UNBOUNDED PRECEDING) AS conv FROM o)
SELECT session_id, min(event_ts) AT TIME ZONE 'UTC' AS start_ts, max(event_ts) AT TIME ZONE 'UTC' AS end_ts, count(*) AS requests,
       list_sort(list(DISTINCT intent) FILTER (WHERE intent IS NOT NULL)) AS intents
FROM c GROUP BY session_id, conv
"""

DISPLAY_FEED_SQL = f"""
WITH {_REPLIES_CTE},
s AS (SELECT *, lag(gallery) OVER (PARTITION BY session_id ORDER BY event_ts NULLS FIRST, request_id) AS prev
      FROM replies WHERE NOT cleared AND gallery IS NOT NULL),
e AS (SELECT * FROM s WHERE prev IS NULL OR prev <> gallery)
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY event_ts NULLS FIRST, request_id) AS seq,
       event_ts AT TIME ZONE 'UTC' AS event_ts, request_id, gallery FROM e
"""
