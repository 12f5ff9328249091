"""Add a field to the lake that devices began to send later, and fill it in for past days from the raw lines.

The lake keeps no line numbers, so a stored row finds its line by its content: curation makes
the same row from the same line each time. Rows come from the lake alone, so patients erased
since then stay erased although their raw lines may still exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas
from vitalake.functions import jsonvalue as J
from vitalake.functions.hashing import require_salt
from vitalake.operators import readings as R
from vitalake.operators.erasure import in_days
from vitalake.plans import swap

PARTS = swap.PARTS
#: What tells stored rows apart: everything but the time of the curation run.
CONTENT = [c for c in schemas.CURATED_COLUMNS if c != "processed_at"]
NO_END = 2**62


def lake_schema(*fields: str) -> T.StructType:
    """The lake's columns and added whole-number fields; days stored without them read as null."""
    return T.StructType(schemas.CURATED.fields + [T.StructField(f, T.IntegerType()) for f in fields])


def _content() -> Column:
    """Digest of a row's content. As text, times keep their microseconds and numbers their exact value."""
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in CONTENT])), 256).alias("_content")


def with_field(lake: DataFrame, found: DataFrame, field: str) -> DataFrame:
    """``lake`` with ``field`` set from ``found``, curated rows that have a value for it.

    Of equal rows, as many get each value as lines have it, the latest curated ones first; the
    rest keep what they had. Equal rows are counted, not numbered one by one, so that a row
    repeated very often doesn't meet in one task.
    """
    values = found.where(F.col(field).isNotNull()).groupBy(_content(), F.col(field).alias("_value")).agg(F.count("*").alias("_n"))
    end = F.sum("_n").over(Window.partitionBy("_content").orderBy("_value"))
    values = values.select("_content", "_value", "_n", end.alias("_end"), F.sum("_n").over(Window.partitionBy("_content")).alias("_all"))
    span = lambda value, low, high: F.struct(value.alias("_value"), low.alias("_from"), high.alias("_to"))
    own = span(F.col("_value"), F.col("_end") - F.col("_n"), F.col("_end"))
    rest = span(F.lit(None).cast("int"), F.col("_end"), F.lit(NO_END).cast("bigint"))
    spans = values.select("_content", F.inline(F.when(F.col("_end") == F.col("_all"), F.array(own, rest)).otherwise(F.array(own))))

    # Counted within each input partition first, which also bounds how often one row is repeated below.
    part = lake.select("*", _content(), F.spark_partition_id().alias("_part"))
    stored = part.groupBy("_content", "processed_at", field, "_part").agg(F.first(F.struct(*CONTENT)).alias("_row"), F.count("*").alias("_n"))
    order = Window.partitionBy("_content").orderBy(F.desc("processed_at"), F.asc_nulls_last(field), "_part")
    stored = stored.withColumn("_high", F.sum("_n").over(order)).withColumn("_low", F.col("_high") - F.col("_n"))
    meets = (stored["_content"] == spans["_content"]) & (F.col("_low") < F.col("_to")) & (F.col("_from") < F.col("_high"))
    copies = F.coalesce(F.least("_high", "_to") - F.greatest("_low", "_from"), "_n")
    matched = stored.join(spans, meets, "left").where(copies > 0)
    columns = [F.col(f"_row.{c}") if c in CONTENT else F.col(c) for c in schemas.CURATED_COLUMNS]
    out = matched.select(*columns, F.coalesce("_value", field).alias(field), F.explode(F.array_repeat(F.lit(True), copies.cast("int"))).alias("_copy"))
    return out.drop("_copy")


def backfill_field(spark: SparkSession, lake_root: str, lines: DataFrame, field: str, path: str, salt: str) -> None:
    """Store ``field`` in the lake for all days that ``lines`` arrived on.

    ``path`` leads to the field in a reading, such as ``$.data.respiratory_rate``; other values
    than whole numbers give null. All days change in one step. Running the job again changes
    nothing, and completes days that were curated in between. Give the lines of some days at a
    time where the lake is too large to store twice.
    """
    swap.recover(spark, lake_root)
    schema = lake_schema(field)
    parsed = R.with_validation(R.pseudonymize(R.readings(lines, keep_object=True), require_salt(salt)))
    value = J.json_integer(F.col("json"), path).alias(field)
    found = R.curated_rows(parsed.where("is_valid"), F.lit(None).cast("timestamp"), value)
    days = [tuple(r) for r in lines.select(*PARTS).distinct().collect()]
    lake = spark.read.schema(schema).parquet(lake_root).where(in_days(days))
    rows = {tuple(r[c] for c in PARTS): r["n"] for r in lake.groupBy(*PARTS).agg(F.count("*").alias("n")).collect()}
    swap.replace_days(spark, lake_root, schema, with_field(lake, found, field), rows)
