"""Report cells: wrapped codes, very long lines and counts with decimals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eodlake.functions.cells import csv_cells, parse_long, unwrap
from eodlake.operators.bars import resolve_as_of
from eodlake.plans import ingest


# Made-up report lines.
@pytest.mark.parametrize(("line", "first"), [
    ('"="00001"","name","1"', "00001"), ('"=""0050""",x', "0050"), ('="0050",x', "0050"), ('"a,""b""",c', 'a,"b"'),
])
def test_first_cell(spark, line, first):
    assert spark.range(1).select(unwrap(F.get(csv_cells(F.lit(line)), 0))).first()[0] == first


def test_line_of_some_megabytes(spark):
    cells = csv_cells(F.concat(F.lit('"'), F.repeat(F.lit("x"), 3_000_000), F.lit('",b')))
    assert spark.range(1).select(F.length(F.get(cells, 0)), F.get(cells, 1)).first()[:] == (3_000_000, "b")


def test_counts_are_cut_toward_zero(spark):
    texts = {"12.9999999": 12, ".5": 0, "-7.9": -7, "(3.7)": -3, "1,234": 1234, "5%": 5, "abc": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_long(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == texts


def test_wrapped_code_reaches_the_price_table(spark, lake_small):
    rows = ingest.ingest_price_reports(spark, lake_small).filter("symbol = '00000' AND source_file = 'price/twse/20260604.csv'")
    assert rows.count() == 1


def test_empty_bars_have_an_as_of_date_before_all_data(spark):
    assert resolve_as_of(spark.createDataFrame([], "date date")).year == 1900
