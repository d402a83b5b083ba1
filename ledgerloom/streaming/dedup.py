"""One request per idempotency key and endpoint within the retention period, as requests
stream in.

A request passes when no passed request of the same (key, endpoint) has a ts in the retention
period before it, in (ts, request_id) order. Requests may arrive late by up to the retention
period, so each waits in Spark's state store until the watermark has passed it. What passed last
is kept for as long as it can block another request and then removed by a timer.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerloom.operators.requests import KEYS, RETENTION_HOURS, invalid_key, request_dedup
from ledgerloom.streaming.stateful import append_to_end, kept_state

_PASSED = "request_id string, idem_key string, endpoint string, micros long"


class OnePerPeriod(StatefulProcessor):
    """Passes the first request of a key, and the next one ``hours`` later or after."""

    def __init__(self, hours: int) -> None:
        self.period = timedelta(hours=hours) // timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.passed = handle.getValueState("passed", "request_id string, micros long")
        self.waiting = handle.getListState("waiting", "micros long, request_id string")

    def wake(self, micros: int) -> None:
        """Have the timer go off once the watermark is at ``micros`` or later."""
        self.handle.registerTimer(-(-micros // 1000))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        last = self.passed.get()[1] if self.passed.exists() else None
        # What passed is final, so a request that it blocks need not wait.
        new = [(r.micros, r.request_id) for r in rows if last is None or not last <= r.micros < last + self.period]
        if new:
            self.waiting.appendList(new)
            self.wake(min(new)[0])
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        last = self.passed.get()[1] if self.passed.exists() else None
        left = []
        for micros, request_id in sorted(map(tuple, self.waiting.get())) if self.waiting.exists() else ():
            if micros > now:
                left.append((micros, request_id))
            elif last is None or micros >= last + self.period:
                last = micros
                self.passed.update((request_id, micros))
                yield Row(request_id=request_id, idem_key=key[0], endpoint=key[1], micros=micros)
        self.waiting.clear()
        if left:
            self.waiting.put(left)
            self.wake(left[0][0])
        if last is not None and last + self.period <= now:
            self.passed.clear()
        elif last is not None:
            self.wake(last + self.period)


def request_dedup_stream(requests: DataFrame, work_dir: str, retention_hours: int = RETENTION_HOURS) -> DataFrame:
    """Runs a stream of requests to the end of what is available. Returns every request that has
    passed, and those still waiting that will pass if nothing earlier arrives."""
    spark = requests.sparkSession
    valid = (requests.filter(~invalid_key(F.col("idem_key"))).select("request_id", *KEYS, "ts")
             .withWatermark("ts", f"{retention_hours} hours").withColumn("micros", F.unix_micros("ts")))
    passed = append_to_end(
        valid.groupBy(*KEYS).transformWithState(OnePerPeriod(retention_hours), _PASSED, "append", "eventtime")
        .select("request_id", *KEYS, F.timestamp_micros("micros").alias("ts")), work_dir, "passed")
    kept = [kept_state(spark, work_dir, "passed", variable).select("key.*", f"{column}.*")
            .select("request_id", *KEYS, F.timestamp_micros("micros").alias("ts"))
            for variable, column in (("passed", "value"), ("waiting", "list_element"))]
    ahead = request_dedup(kept[0].unionByName(kept[1]), retention_hours)
    return passed.unionByName(ahead.join(kept[0].select("request_id"), "request_id", "left_anti"))
