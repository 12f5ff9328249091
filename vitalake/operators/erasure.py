"""Erasure as joins: requests are a table, so predicates become semi and anti joins.

The request side of every join is the set of requested pseudonyms. It is
broadcast only after its row count has been checked against a bound; beyond
that bound the join shuffles on the pseudonym and adaptive execution splits a
hot patient's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.timeparts import utc_date

HASH = "patient_id_hash"
PARTS = ["year", "month", "day"]

# Largest request set (distinct pseudonyms) that is broadcast: about 100 bytes a row.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``small`` only when it has at most ``limit`` rows; else leave it to the planner."""
    return F.broadcast(small) if small.count() <= limit else small


class RequestedKeys:
    """The requested pseudonyms of one batch, prepared once for every scan of the batch.

    Up to Spark's Parquet IN-list threshold (``spark.sql.parquet.pushdown.inFilterThreshold``)
    they are a literal list: the scan receives them as an IN filter, and row
    groups whose statistics, dictionary or bloom filter exclude every one of
    them are skipped. Larger sets are a table joined against, broadcast only
    after its row count has been checked. ``in_place`` tells that flagging moves
    no rows of the table between tasks.
    """

    def __init__(self, hashes: DataFrame, column: str = HASH):
        spark = hashes.sparkSession
        threshold = int(spark.conf.get("spark.sql.parquet.pushdown.inFilterThreshold", "10"))
        first = hashes.columns[0]
        few = hashes.where(F.col(first).isNotNull()).select(first).distinct().limit(threshold + 1).collect()
        if len(few) <= threshold:
            self.values = sorted(r[0] for r in few)
            self.table = None
            self.in_place = True
        else:
            self.values = None
            keys = hashes.select(F.col(first).alias("_requested")).where("_requested IS NOT NULL").distinct()
            self.in_place = keys.count() <= BROADCAST_ROW_LIMIT
            self.table = F.broadcast(keys) if self.in_place else keys

    def select(self, table: DataFrame, column: str = HASH) -> DataFrame:
        """Rows of ``table`` whose pseudonym is requested (exact match; null never matches)."""
        if self.values is not None:
            return table.where(F.col(column).isin(self.values)) if self.values else table.where(F.lit(False))
        return table.join(self.table, F.col(column) == F.col("_requested"), "left_semi")

    def flag(self, table: DataFrame, column: str = HASH, name: str = "_hit") -> DataFrame:
        """``table`` with a boolean column telling whether the row's pseudonym is requested."""
        if self.values is not None:
            return table.withColumn(name, F.coalesce(F.col(column).isin(self.values), F.lit(False)))
        joined = table.join(self.table, F.col(column) == F.col("_requested"), "left")
        return joined.withColumn(name, F.col("_requested").isNotNull()).drop("_requested")


def select_requested(table: DataFrame, hashes, column: str = HASH) -> DataFrame:
    """Rows of ``table`` whose pseudonym is among ``hashes`` (a DataFrame or prepared keys)."""
    keys = hashes if isinstance(hashes, RequestedKeys) else RequestedKeys(hashes)
    return keys.select(table, column)


def footprint(table: DataFrame, hashes, parts: list[str] = PARTS) -> DataFrame:
    """Rows per requested pseudonym and date partition: the one discovery scan of a store.

    Reads only the pseudonym and partition columns. Everything an erasure needs
    before rewriting (per-request counts, the partitions to rewrite) follows
    from this small result.
    """
    return (
        select_requested(table.select(HASH, *parts), hashes)
        .groupBy(HASH, *parts)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def requested_hashes(requests: DataFrame) -> DataFrame:
    """Distinct, non-null requested pseudonyms."""
    return requests.select(HASH).where(F.col(HASH).isNotNull()).distinct()


def credit_order(requests: DataFrame) -> DataFrame:
    """Per pseudonym, the request that gets the counts: earliest by (requested_at nulls last, request_id)."""
    key = F.struct(F.col("requested_at").isNull(), F.col("requested_at"), F.col("request_id"))
    return requests.groupBy(HASH).agg(F.min_by("request_id", key).alias("credited_request_id"))


def credit(requests: DataFrame, per_hash: DataFrame, count_columns: list[str]) -> DataFrame:
    """One row per request: the credited request of a pseudonym gets its counts, others 0."""
    credited = credit_order(requests)
    joined = requests.select("request_id", HASH).join(credited, HASH, "left").join(per_hash, HASH, "left")
    is_credited = F.col("request_id") == F.col("credited_request_id")
    return joined.select(
        "request_id",
        *[
            F.when(is_credited, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast(
                per_hash.schema[c].dataType
            ).alias(c)
            for c in count_columns
        ],
    )


def matching_rows(table: DataFrame, hashes: DataFrame) -> DataFrame:
    """Rows whose pseudonym equals a requested one exactly; null pseudonyms never match."""
    return select_requested(table, hashes)


def affected_partitions(table: DataFrame, hashes: DataFrame, parts: list[str] = PARTS) -> DataFrame:
    """Distinct date partitions holding rows of any requested pseudonym."""
    return matching_rows(table.select(HASH, *parts), hashes).select(*parts).distinct()


def partitions_per_request(table: DataFrame, requests: DataFrame, parts: list[str] = PARTS) -> DataFrame:
    """Per request and partition: rows of its pseudonym there (no crediting)."""
    per_hash = (
        matching_rows(table.select(HASH, *parts), requested_hashes(requests))
        .groupBy(HASH, *parts)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return requests.select("request_id", HASH).join(per_hash, HASH).select("request_id", *parts, "rows")


def per_hash_counts(table: DataFrame, hashes: DataFrame, rows_name: str, partitions_name: str | None = None,
                    parts: list[str] = PARTS) -> DataFrame:
    """Per requested pseudonym: matching rows and, optionally, distinct partitions."""
    matched = matching_rows(table.select(HASH, *parts), hashes)
    aggs = [F.count(F.lit(1)).alias(rows_name)]
    if partitions_name:
        aggs.append(F.count_distinct(*parts).cast("int").alias(partitions_name))
    return matched.groupBy(HASH).agg(*aggs)


def surviving_rows(table: DataFrame, hashes: DataFrame, parts: list[str] = PARTS) -> DataFrame:
    """Rows of the affected partitions that remain once the requested pseudonyms are removed.

    ``left_anti`` keeps rows with a null pseudonym, unlike ``NOT IN`` or ``!=``.
    """
    affected = affected_partitions(table, hashes, parts)
    # The affected partitions are at most one row per day, so broadcasting them is bounded.
    in_affected = table.join(F.broadcast(affected), parts, "left_semi")
    return in_affected.join(bounded_broadcast(hashes), HASH, "left_anti").select(*table.columns)


def day_key(parts: list[str] = PARTS):
    """'YYYY-MM-DD' of the partition columns; a filter on it prunes partitions."""
    return F.concat_ws("-", *[F.col(c) for c in parts])


def in_days(days, parts: list[str] = PARTS):
    """Partition filter for a list of (year, month, day) tuples."""
    return day_key(parts).isin(["-".join(d) for d in days])


def remaining_per_target(targets: dict[str, DataFrame], requests: DataFrame, keys: RequestedKeys | None = None) -> DataFrame:
    """Per request and target: rows still holding its pseudonym (0 when erased)."""
    hashes = keys or RequestedKeys(requested_hashes(requests))
    counts = None
    for name, df in targets.items():
        c = (
            matching_rows(df.select(HASH), hashes)
            .groupBy(HASH)
            .agg(F.count(F.lit(1)).alias("remaining_rows"))
            .withColumn("target", F.lit(name))
        )
        counts = c if counts is None else counts.unionByName(c)
    names = F.array(*[F.lit(n) for n in targets])
    grid = requests.select("request_id", HASH, F.explode(names).alias("target"))
    return grid.join(counts, [HASH, "target"], "left").select(
        "request_id", "target", F.coalesce("remaining_rows", F.lit(0)).cast("bigint").alias("remaining_rows")
    )


def mark_suppressed(valid: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``suppressed``: the reading's pseudonym has a request dated on or after its arrival day."""
    latest = requests.where(F.col(HASH).isNotNull()).groupBy(HASH).agg(
        F.max(utc_date(F.col("requested_at"))).alias("_request_date")
    )
    arrival = F.concat_ws("-", "year", "month", "day").try_cast("date")
    joined = valid.join(bounded_broadcast(latest), HASH, "left")
    return joined.withColumn(
        "suppressed", F.coalesce(arrival <= F.col("_request_date"), F.lit(False))
    ).drop("_request_date")
