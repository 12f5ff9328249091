"""Other spellings of patient ids, which an erasure by pseudonym would miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.hashing import pseudonym, require_salt
from vitalake.functions.text import strip_ws
from vitalake.operators.feed import PENDING


def plain_id(patient_id: Column) -> Column:
    """The id without surrounding white space, in lower case; accents stay."""
    return F.lower(strip_ws(patient_id))


def other_spellings(submissions: DataFrame, readings: DataFrame, salt: str) -> DataFrame:
    """Per submitted request and other spelling of its patient id: the spelling's pseudonym and its readings.

    Submitted ids that are null or blank have no row.
    """
    asked = submissions.select("request_id", F.col("patient_id").alias("asked"), plain_id(F.col("patient_id")).alias("person"))
    asked = asked.where(F.length("person") > 0).distinct()
    # Readings are counted per raw id before they meet the requests.
    seen = readings.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count("*").alias("readings"))
    found = seen.withColumn("person", plain_id(F.col("patient_id"))).join(asked, "person").where(F.col("patient_id") != F.col("asked"))
    return found.select("request_id", pseudonym(F.col("patient_id"), require_salt(salt)).alias("patient_id_hash"), "readings").distinct()


def as_requests(found: DataFrame, submissions: DataFrame) -> DataFrame:
    """A request awaiting approval for each pseudonym found; its id follows from the request and the pseudonym."""
    asked = submissions.groupBy("request_id").agg(F.min("submitted_at").alias("requested_at"), F.min("requester").alias("requester"))
    new_id = F.concat_ws("-", "request_id", F.lit("spelling"), F.substring("patient_id_hash", 1, 16))
    return found.join(asked, "request_id").select(
        new_id.alias("request_id"), "patient_id_hash", F.lit(PENDING).alias("status"), "requested_at", F.col("requested_at").alias("updated_at"), "requester"
    )
