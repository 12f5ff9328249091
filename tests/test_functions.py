"""Column helpers: pseudonyms, white space, times, JSON typing."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from vitalake.functions import jsonvalue as J
from vitalake.functions.hashing import is_pseudonym, pseudonym, require_salt
from vitalake.functions.text import has_visible_char, is_blank, strip_ws
from vitalake.functions.timeparts import iso_instant, utc_date, utc_time_text, whole_seconds_between

# (id, salt, lowercase hex SHA-256 of id followed by salt), computed independently.
HASH_VECTORS = [
    ("patient-12345", "test-salt-value", "f9c8a6ed4c0351dab8ea4e3344f11a5c729735fef5b2d87ecdd45e8c7cbdb22e"),
    ("patient-12345", "test-salt", "c40d899a097f25dac6e43418758a93c564de857c4d540e955cae7b475433b287"),
    ("patient-001", "same-salt", "386ee7e41d3c29c813d3774415d415ff1fae64975ec61e04c1dc809227c543f5"),
    ("patient-002", "same-salt", "baa5194d294571607869608dbd2be476027dfd9295bc944b423546fb3a0d5122"),
    ("pätient-ß", "same-salt", "705381935d22edbecfb24b7fe587a1535613f0af1a150a96f1a4091395ac450a"),
]


@pytest.mark.parametrize("pid,salt,digest", HASH_VECTORS)
def test_pseudonym_vectors(spark, pid, salt, digest):
    got = spark.createDataFrame([(pid,)], "id string").select(pseudonym(F.col("id"), salt)).first()[0]
    assert got == digest


def test_pseudonym_null_empty_and_case(spark):
    salt = "s" * 32
    df = spark.createDataFrame([(None,), ("",), ("patient-1",), ("Patient-1",), ("patient-1 ",)], "id string")
    got = [r[0] for r in df.select(pseudonym(F.col("id"), salt)).collect()]
    assert got[0] is None
    assert got[1] == hashlib.sha256(salt.encode()).hexdigest()
    assert len(set(got[2:])) == 3


def test_salt_length_rule():
    with pytest.raises(ValueError):
        require_salt("short")
    assert require_salt("x" * 32) == "x" * 32


def test_is_pseudonym(spark):
    good = "a" * 64
    df = spark.createDataFrame([(good,), (good.upper(),), ("a" * 63,), (None,), ("'" + "a" * 63,)], "h string")
    assert [r[0] for r in df.select(is_pseudonym(F.col("h"))).collect()] == [True, False, False, False, False]


def test_white_space(spark):
    df = spark.createDataFrame([("  x \t",), ("",), (" \t 　",), (None,), (" {}\n",)], "s string")
    out = df.select(strip_ws(F.col("s")), is_blank(F.col("s")), has_visible_char(F.col("s"))).collect()
    assert [r[0] for r in out] == ["x", "", "", None, "{}"]
    assert [r[1] for r in out] == [False, True, True, True, False]
    assert [r[2] for r in out] == [True, False, False, False, True]


def test_iso_instant(spark):
    cases = [
        ("2024-01-01T12:00:00Z", dt.datetime(2024, 1, 1, 12, 0)),
        ("2024-01-01T12:00:00.5Z", dt.datetime(2024, 1, 1, 12, 0, 0, 500000)),
        ("2024-01-01T12:00:00.123456Z", dt.datetime(2024, 1, 1, 12, 0, 0, 123456)),
        ("2024-01-01T12:00:00+02:00", dt.datetime(2024, 1, 1, 10, 0)),
        ("2024-01-01T12:00:00-05:30", dt.datetime(2024, 1, 1, 17, 30)),
        ("2024-01-01T12:00:00", None),
        ("2024-13-01T12:00:00Z", None),
        ("2024-02-30T12:00:00Z", None),
        ("2024-01-01 12:00:00Z", None),
        ("2024-01-01T12:00:00.1234567Z", None),
        ("1709736110", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [r[0] for r in df.select(F.date_format(iso_instant(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    want = [None if c[1] is None else c[1].strftime("%Y-%m-%d %H:%M:%S.%f") for c in cases]
    assert got == want


def test_ledger_time_text_with_or_without_zone(spark):
    df = spark.createDataFrame([("2024-01-01T18:54:18.617101",), ("2024-01-01T18:54:18.617101Z",), ("junk",)], "t string")
    got = [r[0] for r in df.select(F.unix_micros(utc_time_text(F.col("t")))).collect()]
    assert got[0] == got[1] == int(dt.datetime(2024, 1, 1, 18, 54, 18, 617101, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert got[2] is None


def test_utc_date_and_lag_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2024-01-02T03:00:00Z", "2024-01-02T03:00:10.9Z")], "a string, b string").select(
            iso_instant(F.col("a")).alias("a"), iso_instant(F.col("b")).alias("b")
        )
        r = df.select(utc_date(F.col("a")), whole_seconds_between(F.col("b"), F.col("a")), whole_seconds_between(F.col("a"), F.col("b"))).first()
        assert r[0] == dt.date(2024, 1, 2)
        assert (r[1], r[2]) == (10, -10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_single_object_and_errors(spark):
    lines = [
        '{"a": 1}',
        '{"a": 1}{"b": 2}',
        '{"a": 1} trailing',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]',
        '{"a": ',
        "[1, 2]",
        '"text"',
        "{}",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    out = df.select(J.single_object(F.col("s")).isNotNull(), J.json_error(F.col("s"))).collect()
    assert [r[0] for r in out] == [True, False, False, False, False, False, False, False, True]
    assert out[1][1] == "trailing_content"
    assert out[5][1] == "malformed_json"
    assert out[6][1] == "not_an_object"


def test_field_typing(spark):
    line = (
        '{"s": "72", "n": 72.5, "i": 120, "f": 120.0, "b": true, "z": null, "o": {"k": 1}, '
        '"w": " 7 ", "x": "abc", "e": "", "big": 1e3}'
    )
    df = spark.createDataFrame([(line,)], "s string").select(J.single_object(F.col("s")).alias("o"))
    r = df.select(
        J.json_text(F.col("o"), "$.s"),
        J.json_text(F.col("o"), "$.n"),
        J.json_number(F.col("o"), "$.n"),
        J.json_number(F.col("o"), "$.s"),
        J.json_integer(F.col("o"), "$.i"),
        J.json_integer(F.col("o"), "$.f"),
        J.json_boolean(F.col("o"), "$.b"),
        J.json_boolean(F.col("o"), "$.i"),
        J.json_lenient_number(F.col("o"), "$.s"),
        J.json_lenient_number(F.col("o"), "$.w"),
        J.json_lenient_number(F.col("o"), "$.x"),
        J.json_lenient_number(F.col("o"), "$.e"),
        J.json_lenient_number(F.col("o"), "$.b"),
        J.json_lenient_number(F.col("o"), "$.missing"),
        J.json_type(J.member(F.col("o"), "$.z")),
        J.json_type(J.member(F.col("o"), "$.o")),
        J.json_number(F.col("o"), "$.big"),
    ).first()
    assert tuple(r) == ("72", None, 72.5, None, 120, None, True, None, 72.0, 7.0, None, None, None, None, "null", "object", 1000.0)


def test_salt_hidden_in_plans(spark):
    salt = "made-up-salt-for-this-test-0123456789"
    df = spark.createDataFrame([("p",)], "id string").select(pseudonym(F.col("id"), salt))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert salt not in text
    assert df.first()[0] == hashlib.sha256(f"p{salt}".encode()).hexdigest()
    assert not any(salt in value for _, value in spark.sparkContext.getConf().getAll())
