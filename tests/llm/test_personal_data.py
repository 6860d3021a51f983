"""Personal data against plain regular expressions, and on made-up findings."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tierwise.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def direct(text):
    found = []
    for at, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in re.findall("[0-9]+", m[0])), "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), at, m.end()))
    return sorted(found)


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit(personal_data.example_findings(spark, 2000))


def test_rules_match_plain_expressions(spark, model, scratch, monkeypatch):
    # All names, numbers and addresses are made up.
    rng = random.Random(3)
    parts = ["a", "b.c", "@", ".", "_x", "x@y.z", "1.2.3.4", "256.1.1.1", "0255.0.0.010", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+49", " ", "  ", "-", "(", ")", "7", "é", "\U0001f600", "\n", " at ", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(600)]
    texts += [None, "", texts[0], "a" * 2000, "1" * 2000, "1 " * 1000, "x.y@" * 3000, "+1" + "." * 1000, "a@b.c_x@d.e " * 1000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string, kind int").write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(personal_data, "fit", lambda _: model)
    got = {r.doc_id: r for r in jobs.personal_data_findings(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = direct(text)
        listed = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in want)
        assert [s for s in got[i].spans.split(",") if s.split(":")[0] in PATTERNS] == [s for s in listed.split(",") if s]
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [got[i][f"n_{name}"] for name in PATTERNS] == [sum(k == at for _, k, _ in want) for at in range(4)]


def test_long_runs_take_time_in_proportion(spark, model):
    n = 1_000_000
    texts = ["a" * n + " @", "1" * n, "1 " * n, "+1" + "." * n, "(" * n + "7", "1.2." * n, "a at " * n, "a@b" * n]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: len(r.spans) for r in personal_data.find(df, model).collect()}
    assert [found[i] for i in (0, 1, 2, 3, 4, 6, 7)] == [0] * 7 and found[5] == n // 2


def test_trees_add_what_the_rules_miss(spark, model):
    # Made-up texts.
    texts = [
        (1, "please phone (555) 010-1234 today", "please phone [number] today"),
        (2, "write to ann (at) example (dot) org soon", "write to [address] soon"),
        (3, "invoice no 2024-10-11 2026 was paid", None),
        (None, "we met at home.Then we left", None),
        (None, "mail ann@example.org, call me at 555-010-9876", "mail [email], call me at [number]"),
        (4, None, None),
    ]
    df = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id int, text string")
    found = personal_data.find(df, model)
    assert found.count() == len(texts) and found.where("doc_id IS NULL").count() == 2
    masked = {r.text: r.m for r in df.join(found, df.doc_id == found.doc_id).select("text", personal_data.redacted("text", "spans").alias("m")).collect()}
    assert masked == {t: m or t for i, t, m in texts if i is not None}
    assert personal_data.find(df.limit(0), model).count() == 0


def test_trees_on_findings_they_have_not_seen(spark, model):
    # Other drawn numbers than those of the fit.
    fresh = personal_data.example_findings(spark, 6000).where(F.length("text") % 3 == 0).withColumn("doc_id", F.monotonically_increasing_id())
    found = fresh.join(personal_data.find(fresh, model), "doc_id").select("is_personal", (F.size("spans") > 0).alias("found"))
    right = {(r.is_personal, r.found): r["count"] for r in found.groupBy("is_personal", "found").count().collect()}
    assert right[True, True] > 0.9 * (right[True, True] + right.get((True, False), 0))
    assert right.get((False, True), 0) < 0.1 * right[False, False]
