"""Pseudonyms: salted SHA-256 of an identifier, computed JVM-side."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MIN_SALT_LENGTH = 32
PSEUDONYM_PATTERN = r"^[0-9a-f]{64}\z"


def pseudonym(id_col: Column, salt: str) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 id followed directly by the salt.

    ``concat`` (not ``concat_ws``) keeps a null id null instead of hashing the
    salt alone; an empty id hashes the salt alone.
    """
    return F.sha2(F.concat(id_col, secret(salt)), 256)


def secret(value: str) -> Column:
    """A secret text as a one-row subquery, so that no plan, setting or event log shows it as a literal."""
    return SparkSession.active().createDataFrame([(value,)], "secret string").scalar()


def require_salt(salt: str) -> str:
    """Jobs refuse short salts; the hash expression itself accepts any salt."""
    if salt is None or len(salt) < MIN_SALT_LENGTH:
        raise ValueError(f"salt must be at least {MIN_SALT_LENGTH} characters")
    return salt


def is_pseudonym(col: Column) -> Column:
    """True when the text is exactly 64 lowercase hexadecimal characters."""
    return F.coalesce(col.rlike(PSEUDONYM_PATTERN), F.lit(False))
