"""Column expressions against exact Python arithmetic and Python's own lower-casing."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from chatlens.functions.columns import de_number, raw_tokens, tokens, with_sig4


def sig4_exact(n: int, d: int) -> float:
    """n / d to 4 significant digits, half up, with integer arithmetic only."""
    if n == 0:
        return 0.0
    e = 0
    while n < d * 10**e if e >= 0 else n * 10 ** (-e) < d:
        e -= 1
    while (n >= d * 10 ** (e + 1)) if e + 1 >= 0 else (n * 10 ** (-(e + 1)) >= d):
        e += 1
    exp = e - 3
    num, den = (n, d * 10**exp) if exp >= 0 else (n * 10 ** (-exp), d)
    digits = (2 * num + den) // (2 * den)
    return float(Decimal(digits).scaleb(exp))


def test_sig4_matches_exact_rounding(spark):
    pairs = [(n, d) for n in list(range(0, 400)) + [11745, 10625, 99995, 99994, 1000, 10**9 + 7] for d in (1, 3, 7, 10, 16, 60, 160, 1826, 10**6)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.v for r in with_sig4(df, "n", "d", "v").collect()}
    for n, d in pairs:
        assert got[(n, d)] == sig4_exact(n, d), (n, d)
    assert got[(11745, 1)] == 11750.0
    assert got[(17, 160)] == 0.1063


def test_de_number(spark):
    cases = [(2, 1, "2"), (0, 5, "0"), (-2, 3, "-0,6667"), (1249, 1, "1.249"), (1, 32, "0,0312"),
             (3, 32, "0,0938"), (-1, 100000, "0"), (1234567, 2, "617.283,5")]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a long, b long")
    got = [r.s for r in df.select(de_number(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == [c for _, _, c in cases]
    for a, b, text in cases:
        exact = (Decimal(a) / Decimal(b)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)
        assert text.replace(".", "").replace(",", ".") == (format(exact.normalize(), "f") if exact != 0 else "0")


def test_words_lower_case_like_python(spark):
    # Made-up sample text with Greek capitals, dotted capital I and marks.
    bodies = ["ΟΔΟΣ. ΣΟΦΟΣ-ΣΟΦΟΣ ΑΣ1 Σ", "İKİ İstanbul", "Grüße „Zitat“ a/b <x> 😂x", "ΟΔΟΣ’ ΟΔΟΣ′Α", "tab\there\fform"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.w for r in df.select(tokens(F.col("body")).alias("w")).collect()]
    import regex

    pattern = regex.compile(r"[^ \t\n\r\f.,:;\-!?\"'()“”]+")
    want = [[w.lower() for w in pattern.findall(b)] for b in bodies]
    assert got == want


def test_separators_at_the_edges_make_no_empty_words(spark):
    df = spark.createDataFrame([(0, None), (1, ""), (2, " .-"), (3, "--a, b?\r\n"), (4, "c")], "id int, body string")
    assert {r.id: r.w for r in df.select("id", raw_tokens(F.col("body")).alias("w")).collect()} == {
        0: None, 1: [], 2: [], 3: ["a", "b"], 4: ["c"]
    }


def test_a_body_is_lower_cased_once(spark, capsys):
    """Word by word takes several times as long; a separator after a capital sigma still ends its word."""
    df = spark.createDataFrame([("ΑΣ.Β ΑΣ'Β ΑΣ:Β ΑΣ·Β",)], "body string").select(tokens(F.col("body")).alias("w"))
    assert df.first()["w"] == ["ας", "β", "ας", "β", "ας", "β", "ασ·β"]
    df.explain()
    assert "lambda" not in capsys.readouterr().out
