"""Column expressions shared by the ingest steps and the reports.

Everything here is a plain Spark built-in expression, so it stays inside
whole-stage code generation and runs in the executors' JVMs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A header line of a chat export: "dd.MM.yy, HH:mm:ss: " (two- or four-digit year).
HEADER_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}|\d{2}), (\d{1,2}):(\d{2}):(\d{2}): "

# A whole record: header fields, then the sender up to the first ": " of the
# header line, then the body (the rest of the record, later lines included).
RECORD_PATTERN = (
    r"(?s)^(\d{1,2})\.(\d{1,2})\.(\d{4}|\d{2}), (\d{1,2}):(\d{2}):(\d{2}): "
    r"([^\n]*?): (.*)\z"
)

# Header fields only, for records whose header line has no sender.
RECORD_TIME_PATTERN = r"(?s)^(\d{1,2})\.(\d{1,2})\.(\d{4}|\d{2}), (\d{1,2}):(\d{2}):(\d{2}): "

# Media placeholders: the whole body equals one of these (U+200E included).
IMAGE_PLACEHOLDER = "<\u200eBild weggelassen>"
VOICE_PLACEHOLDER = "<\u200eAudio weggelassen>"
VIDEO_PLACEHOLDER = "<\u200eVideo weggelassen>"

MSG_TYPES = ("TEXT", "IMAGE", "VOICE", "VIDEO")

# What separates words; a word is a maximal run of other characters. Space,
# tab, \n, \r, \f and . , : ; - ! ? " ' ( ) U+201C U+201D.
WORD_SEPARATORS = "[ \\t\\n\\r\\f.,:;\\-!?\"'()“”]+"

BOM = "\ufeff"

# Unicode's Final_Sigma condition, which Spark's lower() does not apply: a
# capital sigma preceded by a cased letter and not followed by one (skipping
# case-ignorable characters) lower-cases to the final form U+03C2.
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_CASE_IGNORABLE = (
    r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:"
    r"\u00b7\u0387\u05f4\u2018\u2019\u2024\u2027\ufe13\ufe52\ufe55\uff07\uff0e\uff1a]"
)
_FINAL_SIGMA = rf"(?<={_CASED}{_CASE_IGNORABLE}{{0,8}})Σ(?!{_CASE_IGNORABLE}*{_CASED})"
# The same for each word of a text: the ignorable characters that separate words end the search.
_FINAL_SIGMA_OF_WORDS = _FINAL_SIGMA.replace("'.:", "")


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark at the start of line 1."""
    no_cr = F.when(line.endswith("\r"), F.substring(line, 1, F.char_length(line) - 1)).otherwise(line)
    return F.when(line_no == 1, F.regexp_replace(no_cr, F.lit("^" + BOM), F.lit(""))).otherwise(no_cr)


# A header line that also names a sender: a second ": " follows the time.
SENDER_HEADER_PATTERN = HEADER_PATTERN + r".*?: "


def is_header(line: Column, needs_sender: bool = False) -> Column:
    """A line that starts a record. With ``needs_sender`` a time-stamped line
    without a sender (a system notice) is not a header and continues the
    record before it, as the original exporter's reader did."""
    return line.rlike(SENDER_HEADER_PATTERN if needs_sender else HEADER_PATTERN)


def classify(body: Column) -> Column:
    """Message type from the body: media only when it equals a placeholder exactly."""
    return (
        F.when(body == F.lit(IMAGE_PLACEHOLDER), F.lit("IMAGE"))
        .when(body == F.lit(VOICE_PLACEHOLDER), F.lit("VOICE"))
        .when(body == F.lit(VIDEO_PLACEHOLDER), F.lit("VIDEO"))
        .otherwise(F.lit("TEXT"))
    )


def raw_tokens(body: Column) -> Column:
    """Array of the words of a body, in order, case as written."""
    # Several times as fast as regexp_extract_all.
    return F.array_remove(F.split(body, WORD_SEPARATORS), "")


def _lower(text: Column, final_sigma: str) -> Column:
    # The regular expression only runs on the rare texts holding a capital sigma.
    fixed = F.when(text.contains("Σ"), F.regexp_replace(text, F.lit(final_sigma), F.lit("ς")))
    return F.lower(F.coalesce(fixed, text))


def lower_word(word: Column) -> Column:
    """Locale-free full lower-casing of one word, final sigma included."""
    return _lower(word, _FINAL_SIGMA)


def tokens(body: Column) -> Column:
    """Array of the lower-cased words of a body, in order."""
    # Lower-casing the body once is several times as fast as doing so word by word.
    return raw_tokens(_lower(body, _FINAL_SIGMA_OF_WORDS))


def full_match(word: Column, pattern: str) -> Column:
    """True when the regular expression matches the whole word."""
    return word.rlike(r"\A(?:" + pattern + r")\z")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a TIMESTAMP_NTZ, as DATE (no time zone)."""
    return F.trunc(ts.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole wall-clock seconds from start to end."""
    return F.timestamp_diff("SECOND", start, end)


def _pow10(e: Column) -> Column:
    return F.pow(F.lit(10), e).cast("decimal(38,0)")


def with_sig4(df: DataFrame, n: str, d: str, out: str) -> DataFrame:
    """Add ``out`` = n / d rounded to 4 significant digits, half up on the exact
    decimal ratio (11745 -> 11750, 17/160 = 0.10625 -> 0.1063).

    n and d name non-negative integer columns with d > 0 (n may be null; the
    result is then null). The decimal exponent comes from a double logarithm
    and is corrected with exact integer comparisons; the digits come from an
    exact integer division. The steps are separate projections so that each
    intermediate value is computed once per row.
    """
    nd = F.col(n).cast("decimal(38,0)")
    dd = F.col(d).cast("decimal(38,0)")
    g = F.col("_sig4_g")

    def ge_pow(e: Column) -> Column:
        # n / d >= 10^e, exactly
        return F.when(e >= 0, nd >= dd * _pow10(e)).otherwise(nd * _pow10(-e) >= dd)

    k = F.col("_sig4_k")
    staged = (
        df.withColumn(
            "_sig4_g",
            F.floor(F.log10(F.greatest(F.col(n), F.lit(1)).cast("double") / F.col(d).cast("double"))).cast("int"),
        )
        .withColumn(
            "_sig4_k",
            F.lit(3) - F.when(~ge_pow(g), g - 1).when(ge_pow(g + 1), g + 1).otherwise(g),
        )
        .withColumn("_sig4_up", _pow10(F.greatest(k, F.lit(0))))
        .withColumn("_sig4_dn", _pow10(F.greatest(-k, F.lit(0))))
        .withColumn("_sig4_num", F.lit(2) * nd * F.col("_sig4_up") + dd * F.col("_sig4_dn"))
        .withColumn("_sig4_den", F.lit(2) * dd * F.col("_sig4_dn"))
    )
    num, den = F.col("_sig4_num"), F.col("_sig4_den")
    q = ((num - num % den) / den).cast("decimal(38,0)")  # exact floor division
    value = (q * F.col("_sig4_dn")).cast("double") / F.col("_sig4_up").cast("double")
    return staged.withColumn(out, F.when(F.col(n) == 0, F.lit(0.0)).otherwise(value)).drop(
        "_sig4_g", "_sig4_k", "_sig4_up", "_sig4_dn", "_sig4_num", "_sig4_den"
    )


def de_number(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in German notation: at most 4 decimals, rounded
    half-even on the exact ratio, decimal comma, '.' between thousands, no
    trailing zeros and no minus sign on zero (2, 0, -0,6667, 1.249)."""
    ratio = numerator.cast("decimal(20,0)") / denominator.cast("decimal(20,0)")
    rounded = F.bround(ratio, 4)
    text = F.call_function("format_number", rounded, F.lit("#,##0.####"))
    return F.translate(text, ",.", ".,")
