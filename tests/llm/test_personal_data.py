"""Personal data (all invented) against the patterns applied one by one."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from vitalake.llm import personal_data as P
from vitalake.llm.queries import personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    return {"email": True, "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def expected(text):
    found = ((m.start(), i, m.end()) for i, k in enumerate(P.KINDS) for m in re.finditer(PATTERNS[k], text) if passes(k, m[0]))
    return [(a, k, b) for a, k, b in sorted(found)]


def test_base_spans_equal_the_patterns(docs):
    rnd = random.Random(9)
    parts = ["a@b.co", "x.y@mail.example.org", "@", ".", "1.2.3.4", "999.1.1.1", "0255.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "(", " ", " ", "é", "漢", "_", "-", "7", "word"]
    texts = ODD_TEXTS + ["".join(rnd.choices(parts, k=rnd.randint(2, 40))) for _ in range(500)] + ["a@b.co " * 700]
    for row in P.find_personal_data(docs(texts)).collect():
        assert [(s["start"], s["kind"], s["end"]) for s in row["spans"] if s["base"]] == expected(texts[row["doc_id"]] or "")


def test_counts_by_kind_follow_the_patterns(docs, spark, tmp_path):
    texts = ["+1 555 010 9999", "1.2.3.4 and 5.6.7.8", "a@b.co or c@d.co, 4111 1111 1111 1111, 1.2.3.4", "none", None]
    docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data_spans(spark, str(tmp_path)).collect():
        kinds = [kind for _, kind, _ in expected(texts[row["doc_id"]] or "")]
        assert [row[f"n_{name}"] for name in P.KINDS] == [kinds.count(i) for i in range(len(P.KINDS))]


def test_labelers_add_spans_and_redaction_replaces_them(docs):
    texts = [f"mail jo{i}@example.com or call +1 (555) 010-{i:04d} now" for i in range(60)]
    texts += ["contact jo [at] example [dot] com please", "phone (555) 010-7777 today", "version 1.2.3.999 and 1234567", None]
    got = [r["text"] for r in P.without_personal_data(docs(texts)).orderBy("doc_id").collect()]
    assert got[0] == "mail [EMAIL] or call [PHONE] now"
    assert got[60:] == ["contact [EMAIL] please", "phone [PHONE] today", "version 1.2.3.999 and 1234567", None]


def test_overlapping_spans_leave_nothing_readable(docs):
    texts = ["call +1 555 123 4567.jane@mail.com today", "+1 555 123 4567.jane@mail.com, 10.0.0.1"]
    got = [r["text"] for r in P.without_personal_data(docs(texts)).orderBy("doc_id").collect()]
    assert got == ["call [PHONE] today", "[PHONE], [IP]"]


def test_running_totals_over_many_elements(spark):
    sizes = F.sequence(F.lit(1).cast("long"), F.lit(1000).cast("long"))
    got = spark.range(1).select(P._totals(sizes)).first()[0]
    assert got[:1000] == [i * (i + 1) // 2 for i in range(1000)]
