"""The history of the security list, over made-up loads."""

from __future__ import annotations

import datetime as dt

from eodlake.operators.listing_history import empty_loads, listing_history
from eodlake.schemas import LISTING_LOADS_DDL

PAGE = (
    '<table class="h4"><tr><td>code</td><td>isin</td><td>date</td><td>market</td><td>industry</td></tr>'
    '<tr><td colspan="7"><b> 股票 <b></td></tr>{}</table>'
)
ROW = "<tr><td>{}\u3000{}</td><td></td><td>1990/05/01</td><td>上市</td><td>{}</td></tr>"


def load(number: int, day: int, file_name: str, text: str, encoding: str = "utf-8-sig", hour: int = 8):
    return (number, "twse", file_name, dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc), text.encode(encoding))


def test_runs_of_equal_loads(spark):
    loads = [
        load(1, 1, "list2.csv", "id,name,listing_date,market,industry\r\n1101,甲,1990/05/01,上市,水泥\r\n1102,乙,bad,上市,\r\n"),
        load(2, 5, "list2.html", PAGE.format(ROW.format("1101", "甲", "水泥")), "cp950"),
        load(3, 7, "list2.csv", "<html><body>maintenance</body></html>"),
        # Two files of one day: the later one wins where both list a security.
        load(4, 9, "list2.csv", "Id,Name,PublishDate,MarketId,IndustryId\r\n1101,甲,1990/05/01,上市,水泥\r\n1102,乙,,上市,\r\n"),
        load(5, 9, "list2.html", PAGE.format(ROW.format("1101", "甲 新", "水泥")), "cp950", hour=9),
    ]
    frame = spark.createDataFrame(loads, LISTING_LOADS_DDL)
    got = sorted(
        (r.symbol, r.valid_from.day, r.valid_to and r.valid_to.day, r.change, r.name, r.listing_date)
        for r in listing_history(frame).collect()
    )
    since = dt.date(1990, 5, 1)
    assert got == [
        ("1101", 1, 9, "added", "甲", since),
        ("1101", 9, None, "changed", "甲新", since),
        ("1102", 1, 5, "added", "乙", None),
        ("1102", 9, None, "added", "乙", None),
    ]
    assert [r.load_id for r in empty_loads(frame).collect()] == [3]
    assert listing_history(frame.limit(0)).count() == 0
