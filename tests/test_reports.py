"""The nested daily flow report, the daily run and symbol documents."""

from __future__ import annotations
from compare import rows_equal

from eodlake.plans import flows, refresh


def test_chip_report_sections_equal_the_standalone_jobs(spark, lake_small):
    report = flows.chip_report(spark, lake_small).collect()
    assert len(report) == 1
    doc = report[0]
    checks = {
        "industry_flow": flows.industry_flow,
        "day_trading_heat": flows.day_trading_heat,
        "price_up_foreign_sell": flows.price_up_foreign_sell,
        "price_down_investment_trust_buy": flows.price_down_investment_trust_buy,
        "margin_increase_price_weak": flows.margin_increase_price_weak,
        "high_day_trading_ratio_risk": flows.high_day_trading_ratio_risk,
        "institutional_rankings": flows.institutional_rankings,
        "margin_rankings": flows.margin_rankings,
    }
    for name, job in checks.items():
        want = job(spark, lake_small)
        cols = list(doc[name][0].__fields__) if doc[name] else want.columns
        ok, why = rows_equal([tuple(r) for r in doc[name]], [tuple(r[c] for c in cols) for r in want.collect()])
        assert ok, (name, why)
    totals = flows.institutional_totals(spark, lake_small).collect()[0]
    assert tuple(doc.totals) == tuple(totals)
    status = {r.dataset: r for r in flows.source_status(spark, lake_small).collect()}
    want_warnings = sorted(f"no_rows_on_target:{d}" for d, r in status.items() if r.missing_target)
    assert sorted(doc.warnings) == want_warnings


def test_daily_refresh_summary(spark, lake_tiny):
    out = refresh.daily_refresh(spark, lake_tiny).collect()
    assert len(out) == 1
    row = out[0]
    assert {a.dataset for a in row.appended} == {"bars", "margin_book", "day_trades", "inst_flows"}
    assert row.as_of is not None and row.breadth.symbols == row.snapshot_series
    assert row.audit_ok == all(c.status != "MISSING" for c in row.coverage)
