import json
import threading

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators import requests as Q


class FakeClock:
    """Time that only moves when something sleeps."""

    def __init__(self):
        self.t = 0.0

    def now(self):
        return self.t

    def sleep(self, seconds):
        self.t += max(0.0, seconds)


class FlakyTransport:
    """Answers 503 for the first ``failures[request_no]`` calls of a request, then 200."""

    def __init__(self, clock, failures):
        self.clock = clock
        self.failures = dict(failures)
        self.calls = {}

    def __call__(self, request, credential):
        n = self.calls.get(request["request_no"], 0) + 1
        self.calls[request["request_no"]] = n
        if n <= self.failures.get(request["request_no"], 0):
            return 503, None
        return 200, json.dumps({"t": self.clock.t, "credential": credential, "url": request["url"]})


def test_slots_are_placed_in_their_own_partitions(spark):
    reqs = Q.group_requests(spark, 1, 24 * 42)
    placed = Q.place_slots(Q.assign_slots(reqs, 4, batch_size=24 * 42), 4)
    parts = placed.select("slot", F.spark_partition_id().alias("p")).distinct().collect()
    assert sorted((r.slot, r.p) for r in parts) == [(0, 0), (1, 1), (2, 2), (3, 3)]
