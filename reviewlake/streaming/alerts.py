"""Alerts on products that get several low ratings in a row, from a stream with messages out of order.

A product's messages wait in its state until the watermark has passed them, so they are judged in the order of their
timestamps; each is then forgotten, and only the open run of low ratings is kept. No built-in aggregate looks at the
order of rows, so the rule runs in pandas, once per product and batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reviewlake.operators.layers import parse_messages
from reviewlake.streaming.runner import run_available

LOW = (1, 2)
#: A message as it waits: microseconds, topic, partition, offset, review id and rating, in the order of judgement.
WAITING = ["at", "topic", "partition", "offset", "review_id", "star_rating"]
_STATE = ("started long, review_ids array<string>, ats array<long>, topics array<string>, partitions array<int>, "
          "offsets array<long>, reviews array<string>, ratings array<int>")
_ALERT = "topic string, partition int, offset long, product_id string, started long, at long, review_ids array<string>"


def judge(rows: list[tuple], started: int | None, review_ids: list[str], enough: int) -> tuple[list[tuple], int | None, list[str]]:
    """Alerts of a product's next messages in order, and its open run: when it started and its first review ids.

    A run gives one alert, when its ``enough``-th different review comes; repeats of a review do not count.
    """
    alerts = []
    for at, topic, partition, offset, review_id, rating in rows:
        if rating not in LOW:
            started, review_ids = None, []
            continue
        started = at if started is None else started
        if review_id not in review_ids and len(review_ids) < enough:
            review_ids = [*review_ids, review_id]
            if len(review_ids) == enough:
                alerts.append((topic, partition, offset, started, at, review_ids))
    return alerts, started, review_ids


def low_rating_alerts(
    envelopes: DataFrame, out_path: str, checkpoint: str, enough: int = 3, delay: str = "10 seconds",
) -> StreamingQuery:
    """Append an alert when a product gets ``enough`` low ratings (1 or 2 stars) from different reviews in a row.

    Messages without a review id, product or readable rating are skipped. A message is judged once the newest one is
    ``delay`` ahead of it.
    """
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        started, review_ids, *lists = state.get if state.exists else (None, [], *[[] for _ in WAITING])
        rows = list(zip(*lists))
        if not state.hasTimedOut:
            rows += [row for frame in frames for row in frame[WAITING].itertuples(index=False, name=None)]
        rows.sort()
        watermark = state.getCurrentWatermarkMs() * 1000
        ready = [row for row in rows if row[0] <= watermark]
        alerts, started, review_ids = judge(ready, started, list(review_ids), enough)
        rows = rows[len(ready) :]
        if rows or started is not None:
            state.update((started, review_ids, *([list(c) for c in zip(*rows)] or [[] for _ in WAITING])))
            if rows:
                # The timer rings when the watermark is past it, one millisecond before the first message is due.
                state.setTimeoutTimestamp(rows[0][0] // 1000 - 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame([(*a[:3], key[0], *a[3:]) for a in alerts], columns=[c.split()[0] for c in _ALERT.split(", ")])

    reviews = parse_messages(envelopes.withWatermark("timestamp", delay), keep=["timestamp", "topic", "partition", "offset"])
    whole = (F.coalesce("review_id", F.lit("")) != "") & (F.coalesce("product_id", F.lit("")) != "") & F.col("star_rating").isNotNull()
    # The condition names the timestamp, so Spark tests it after the watermark has seen every message.
    kept = reviews.where(F.when(F.col("timestamp").isNotNull(), whole)).select(
        "product_id", "timestamp", F.unix_micros("timestamp").alias("at"), *WAITING[1:])
    found = kept.groupBy("product_id").applyInPandasWithState(follow, _ALERT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    out = found.select("topic", "partition", "offset", "product_id", F.timestamp_micros("started").alias("started_at"),
                       F.timestamp_micros("at").alias("alerted_at"), "review_ids")
    return run_available(out, checkpoint, path=out_path)
