"""Cleansing and typing of raw report cells, all as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" in the exchange reports.
NULL_TOKENS = ["", "--", "---", "N/A", "NA"]

# One CSV field: a code written as "="0050"", a quoted field (with "" escapes) or a run of
# non-commas. The quantifiers give nothing back, so a line of any length is safe.
CSV_FIELD = r'(?:^|,)("="[^"]*""|"[^"]*+(?:""[^"]*+)*+"|[^,]*)'

DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
ALL_SPACE = r"[\s　]+"
ASCII_ALNUM = r"\A[A-Za-z0-9]+\z"


def csv_cells(line: Column) -> Column:
    """The fields of one CSV line, unquoted, as ARRAY<STRING>."""
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, 1 << 30).substr(F.lit(1), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def strip_text(c: Column) -> Column:
    """Trim white space at both ends, including tabs and U+3000."""
    return F.regexp_replace(c, r"^[\s　]+|[\s　]+$", "")


def unwrap(c: Column) -> Column:
    """Trimmed text without a leading '=' and without wrapping quotes
    (``="0050"`` becomes ``0050``).

    A chain of single-use steps, so the cell is read once per step."""
    t = F.regexp_replace(strip_text(c), r"\A=", "")
    t = F.regexp_replace(t, r'(?s)\A"(.*)"\z', "$1")
    return strip_text(t)


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``: a lambda variable, so a
    value used several times in ``body`` is computed once per row rather
    than copied into every use."""
    return F.get(F.transform(F.array(value), body), 0)


def clean_cell(c: Column) -> Column:
    """Unwrapped text with commas removed; the no-value tokens become NULL."""
    return let(
        F.regexp_replace(unwrap(c), ",", ""),
        lambda t: F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t),
    )


def parse_double(c: Column) -> Column:
    """A decimal price, else NULL ('nan', 'inf', '5%' and '(5)' are NULL)."""
    return let(clean_cell(c), lambda t: F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))


def parse_long(c: Column) -> Column:
    """A count: '%' dropped, '(n)' negative, decimals truncated toward zero."""
    def parse(t: Column) -> Column:
        neg = t.rlike(r"\A\(.*\)\z")
        body = F.when(neg, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)
        # The zero stands for a whole part that is missing, as in '.5'.
        whole = F.concat(F.regexp_extract(body, r"\A([+-]?)", 1), F.lit("0"), F.regexp_extract(body, r"\A[+-]?([0-9]*)", 1))
        count = F.when(body.rlike(DECIMAL_TEXT), whole.try_cast("bigint"))
        return F.when(neg, -count).otherwise(count)
    return let(F.regexp_replace(clean_cell(c), "%", ""), parse)


def text_or_empty(c: Column) -> Column:
    """Trimmed text, '' when missing."""
    return F.coalesce(unwrap(c), F.lit(""))


def is_symbol(c: Column) -> Column:
    return F.coalesce(c.rlike(ASCII_ALNUM), F.lit(False))


def roc_year(date: Column) -> Column:
    return F.year(date) - 1911


def roc_slash_date(date: Column) -> Column:
    """ROC-calendar date as '115/06/05'."""
    return F.format_string("%d/%02d/%02d", roc_year(date), F.month(date), F.dayofmonth(date))


def roc_long_date(date: Column) -> Column:
    """ROC-calendar date as '115年06月05日'."""
    return F.format_string("%d年%02d月%02d日", roc_year(date), F.month(date), F.dayofmonth(date))


def file_date(file_name: Column) -> Column:
    """The date of a report file named 'yyyyMMdd.csv', NULL otherwise."""
    good = file_name.rlike(r"\A[0-9]{8}\.csv\z")
    return F.when(good, F.try_to_date(file_name.substr(1, 8), "yyyyMMdd"))


def conform_date(text: Column) -> Column:
    """Reads 'yyyyMMdd', 'yyyy-MM-dd' and 'yyyy/M/d'."""
    t = strip_text(text)
    return F.coalesce(
        F.when(t.rlike(r"\A[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd")),
        F.when(t.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(t, "yyyy-M-d")),
        F.when(t.rlike(r"\A[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"), F.try_to_date(t, "yyyy/M/d")),
    )
