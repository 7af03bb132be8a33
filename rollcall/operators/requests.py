"""Request planning for a crawl: ids become 24-id requests, requests become
saved batches, and each batch is split into one slice per credential.

Dense ranges are cut arithmetically with ``spark.range`` (no shuffle). Sparse
id lists are cut by position in ascending id order, using the distributed
prefix sums of ``rollcall.operators.positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.positions import with_offsets

IDS_PER_REQUEST = 24
IDS_PER_BATCH = 100_008
API_ENDPOINT = "https://api.example.test/method/execute.getUsersData"
API_VERSION = "5.199"
REQUEST_FIELDS = "last_seen,city,country"
REQUEST_CHUNK = 4096


def id_range(spark: SparkSession, start: int, count: int) -> DataFrame:
    """Ids ``start .. start + count``, both inclusive: ``count + 1`` ids."""
    return spark.range(start, start + count + 1).select(F.col("id").cast("bigint"))


def group_requests(spark: SparkSession, start: int, finish: int, size: int = IDS_PER_REQUEST) -> DataFrame:
    """Consecutive requests of at most ``size`` ids over ``start .. finish``."""
    first = F.col("id")
    return spark.range(start, finish + 1, size).select(
        ((first - F.lit(start)) / F.lit(size)).cast("bigint").alias("request_no"),
        F.sequence(first, F.least(first + F.lit(size - 1), F.lit(finish))).alias("ids"),
    )


def request_number(id, start: int, size: int = IDS_PER_REQUEST) -> F.Column:
    """Number of the request that holds ``id`` when ``group_requests`` cuts a range from ``start``."""
    return F.floor((id - F.lit(start)) / F.lit(size)).cast("bigint")


def requests_per_batch(batch_size: int = IDS_PER_BATCH, size: int = IDS_PER_REQUEST) -> int:
    if batch_size < size:
        raise ValueError(f"a batch of {batch_size} ids holds no full request of {size}")
    return batch_size // size


def plan_batches(requests: DataFrame, batch_size: int = IDS_PER_BATCH, size: int = IDS_PER_REQUEST) -> DataFrame:
    """``(batch_no, lo, hi, n_requests)`` with each batch's true inclusive id bounds."""
    per_batch = requests_per_batch(batch_size, size)
    return (
        requests.groupBy(F.expr(f"request_no div {per_batch}").alias("batch_no"))
        .agg(
            F.min(F.array_min("ids")).alias("lo"),
            F.max(F.array_max("ids")).alias("hi"),
            F.count(F.lit(1)).cast("int").alias("n_requests"),
        )
    )


def assign_slots(requests: DataFrame, credentials: int, batch_size: int = IDS_PER_BATCH, size: int = IDS_PER_REQUEST) -> DataFrame:
    """Each request's ``batch_no`` and credential ``slot``.

    A batch's ``n`` requests are cut into ``credentials`` contiguous slices:
    the request at position ``j`` gets slot ``((j + 1) * k - 1) div n``.
    Request numbers run consecutively from the batch's first request, as the
    request builders here number them, so ``j`` and ``n`` are arithmetic on the
    request number and the last request number (one scalar subquery); no
    join or per-batch table is needed.
    """
    per_batch = requests_per_batch(batch_size, size)
    k = int(credentials)
    last = requests.select(F.max("request_no")).scalar()
    batch_no = F.expr(f"request_no div {per_batch}")
    first = batch_no * F.lit(per_batch)
    n = F.least(F.lit(per_batch).cast("bigint"), last + F.lit(1) - first)
    position = F.col("request_no") - first
    slot = ((position + 1) * F.lit(k) - 1) / n
    slot = F.floor(slot).cast("int")
    return requests.select(*requests.columns, batch_no.alias("batch_no"), slot.alias("slot"))


def place_slots(assigned: DataFrame, partitions: int) -> DataFrame:
    """Each credential slot in one partition, so no two tasks share a credential.

    With as many partitions as slots, every slot has its own.
    """
    return assigned.repartitionById(int(partitions), F.col("slot"))


def request_url(endpoint: str = API_ENDPOINT, version: str = API_VERSION, fields: str = REQUEST_FIELDS):
    """``endpoint?v=…&user_ids=1,2,…&fields=…`` of a request's ``ids``."""
    ids = F.array_join(F.transform("ids", lambda i: i.cast("string")), ",")
    return F.concat(F.lit(f"{endpoint}?v={version}&user_ids="), ids, F.lit(f"&fields={fields}"))


def request_urls(
    requests: DataFrame,
    endpoint: str = API_ENDPOINT,
    version: str = API_VERSION,
    fields: str = REQUEST_FIELDS,
) -> DataFrame:
    """The URL of every request."""
    return requests.select("request_no", request_url(endpoint, version, fields).alias("url"))


def group_runs(runs: DataFrame, size: int = IDS_PER_REQUEST) -> DataFrame:
    """Cut ascending runs of ids into requests of ``size`` by position.

    ``runs`` has one row per run with ``first_id``, ``length`` and ``step``
    (1 for a run of consecutive ids, 0 for one id repeated ``length`` times).
    Runs are numbered by a distributed prefix sum of their lengths; each run
    is then split at request borders, so the work is proportional to the
    number of runs and requests, never to one large group.
    """
    placed = with_offsets(runs, order_by="first_id", weight="length", out="pos")
    first_req = F.expr(f"pos div {size}")
    last_req = F.expr(f"(pos + length - 1) div {size}")
    # A run spanning many requests (one id listed very often, a long gap) is
    # cut into chunks of requests spread over the tasks before expansion.
    chunked = placed.select(
        "first_id", "length", "step", "pos", last_req.alias("_last"),
        F.explode(F.sequence(first_req, last_req, F.lit(REQUEST_CHUNK).cast("bigint"))).alias("_chunk"),
    ).repartition("_chunk")
    requests_in_chunk = F.sequence(F.col("_chunk"), F.least(F.col("_chunk") + F.lit(REQUEST_CHUNK - 1), F.col("_last")))
    pieces = chunked.select("first_id", "length", "step", "pos", F.explode(requests_in_chunk).alias("request_no"))
    lo = F.greatest(F.col("request_no") * size, F.col("pos"))
    hi = F.least((F.col("request_no") + 1) * size, F.col("pos") + F.col("length"))
    start_id = F.col("first_id") + (lo - F.col("pos")) * F.col("step")
    count = hi - lo
    part = F.when(
        F.col("step") == 0, F.array_repeat(F.col("first_id"), count.cast("int"))
    ).otherwise(F.sequence(start_id, start_id + count - 1))
    return (
        pieces.select("request_no", part.alias("part"))
        .groupBy("request_no")
        .agg(F.array_sort(F.flatten(F.collect_list("part"))).alias("ids"))
    )


def group_id_list(ids: DataFrame, size: int = IDS_PER_REQUEST) -> DataFrame:
    """Requests of ``size`` ids from a listed-id column ``id``, ascending, repeats kept."""
    runs = ids.groupBy(F.col("id").cast("bigint").alias("first_id")).agg(F.count(F.lit(1)).alias("length"))
    return group_runs(runs.withColumn("step", F.lit(0).cast("bigint")), size)


def group_missing_ranges(ranges: DataFrame, size: int = IDS_PER_REQUEST) -> DataFrame:
    """Requests of ``size`` ids straight from ``(first_id, length)`` gap runs."""
    return group_runs(ranges.select("first_id", "length", F.lit(1).cast("bigint").alias("step")), size)
