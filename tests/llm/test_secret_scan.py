"""All credentials here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chatlens.llm import secret_scan


def value(pick):
    return "".join(pick.choices("0123456789abcdef", k=40))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(11)
    word = lambda: pick.choice("internationally communication responsibilities rain window garden written notebook".split())
    made = []
    for i in range(400):
        filler = " ".join(word() for _ in range(12))
        harmless = pick.choice([f"see /usr/share/{word()}/{word()}.txt", f"{word()}{word()}", "https://example.com/" + word() + "/index.html", f"commit {value(pick)} of"])
        made.append(f"é {filler} {harmless} {filler}" + (f' {pick.choice(["token", "password", "api key"])} = "{value(pick)}" and' if i % 4 == 0 else ""))
    return made


def test_forest_removes_false_alarms(documents, texts):
    docs = documents(texts).selectExpr("*", "1 AS start", "2 AS features", "3 AS label")
    candidates = secret_scan.find_candidates(docs, secret_scan.frequent_words(docs))
    labelled = candidates.withColumn("label", (F.col("before").endswith('= "')).cast("int"))
    forest = secret_scan.fit(labelled.where("doc_id < 200"))
    rows = secret_scan.accept(labelled, forest).where("doc_id >= 200").collect()
    assert candidates.count() > 500
    assert {r["doc_id"] for r in rows} == {i for i in range(200, 400) if i % 4 == 0}
    assert all(texts[r["doc_id"]][r["start"] :].startswith(r["value"]) and r["label"] for r in rows)


def test_odd_rows(documents):
    docs = documents([None, "", "short", "x" * 100_000])
    candidates = secret_scan.find_candidates(docs, secret_scan.frequent_words(docs))
    assert [(r["doc_id"], r["start"], len(r["value"])) for r in candidates.collect()] == [(3, 0, 100_000)]
    assert secret_scan.fit(candidates.withColumn("label", F.lit(0))) is None
    assert secret_scan.accept(candidates, None).count() == 1
    assert secret_scan.find_candidates(docs.limit(0), ()).count() == 0


@pytest.mark.parametrize(
    "text, values",
    [
        ("password: S3!x@q# and", ["S3!x@q#"]),
        ('{"dbPassword": "two words", "n": 1}', ["two words"]),
        ("clave='a$b' PWD=x%y", ["a$b", "x%y"]),
        ("monkey: banana, time = now", []),
        (f'pwd = "{"ab12" * 5} and more"', [f"{'ab12' * 5} and more", "ab12" * 5]),
        (f"/srv/data/files/token={'ab12' * 5}", ["/srv/data/files/token=", "ab12" * 5]),
        ("token = ", []),
    ],
)
def test_assigned_values_are_candidates_whole(documents, text, values):
    rows = secret_scan.find_candidates(documents([text]), ()).orderBy("start").collect()
    assert sorted(r["value"] for r in rows) == sorted(values)
    assert all(text[r["start"] :].startswith(r["value"]) for r in rows)


def test_short_values_stay_hidden(spark):
    values = ["", "hunt", "S3!x@q#", "a" * 15, "k9" * 8]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    shown = [row[0] for row in table.orderBy("i").select(secret_scan.redact(F.col("value"))).collect()]
    assert shown == [f"... ({len(v)} characters)" for v in values[:4]] + ["k9k9... (16 characters)"]
