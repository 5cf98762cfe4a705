"""Stored schemas of the lake tables, in column order; every field is nullable."""

from __future__ import annotations

from pyspark.sql.types import StructType

BARS_DDL = (
    "date DATE, market STRING, symbol STRING, name STRING, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, amount BIGINT, transactions BIGINT, source_file STRING"
)
MARGIN_DDL = (
    "date DATE, market STRING, symbol STRING, name STRING, margin_buy BIGINT, margin_sell BIGINT, "
    "margin_cash_repay BIGINT, margin_prev_balance BIGINT, margin_balance BIGINT, margin_limit BIGINT, "
    "short_buy BIGINT, short_sell BIGINT, short_stock_repay BIGINT, short_prev_balance BIGINT, "
    "short_balance BIGINT, short_limit BIGINT, offset BIGINT, note STRING, source_file STRING"
)
DAY_TRADES_DDL = (
    "date DATE, market STRING, symbol STRING, name STRING, suspend_note STRING, day_trade_volume BIGINT, "
    "day_trade_buy_amount BIGINT, day_trade_sell_amount BIGINT, source_file STRING"
)
INST_FLOWS_DDL = (
    "date DATE, market STRING, symbol STRING, name STRING, foreign_buy BIGINT, foreign_sell BIGINT, "
    "foreign_net BIGINT, foreign_dealer_buy BIGINT, foreign_dealer_sell BIGINT, foreign_dealer_net BIGINT, "
    "investment_trust_buy BIGINT, investment_trust_sell BIGINT, investment_trust_net BIGINT, "
    "dealer_net BIGINT, dealer_self_buy BIGINT, dealer_self_sell BIGINT, dealer_self_net BIGINT, "
    "dealer_hedge_buy BIGINT, dealer_hedge_sell BIGINT, dealer_hedge_net BIGINT, total_net BIGINT, "
    "source_file STRING"
)
LISTINGS_DDL = (
    "symbol STRING, name STRING, listing_date DATE, market STRING, industry STRING, source_file STRING"
)
LANDED_REPORTS_DDL = (
    "report_id BIGINT, dataset STRING, market STRING, file_name STRING, landed_at TIMESTAMP, content BINARY"
)
NO_DATA_DAYS_DDL = "dataset STRING, market STRING, date DATE"
LISTING_PAGES_DDL = "market STRING, html STRING"
INDUSTRY_IDS_DDL = "industry_id BIGINT, industry STRING"
SECURITY_MASTER_DDL = (
    "symbol STRING, name STRING, listing_date DATE, market_id INT, industry_id BIGINT"
)
MONTH_ITEM_DDL = (
    "day STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, lots BIGINT, turnover DOUBLE, "
    "transactions BIGINT"
)
MONTH_DOCS_DDL = (
    "symbol STRING, month STRING, items ARRAY<STRUCT<day: STRING, open: DOUBLE, high: DOUBLE, low: DOUBLE, "
    "close: DOUBLE, lots: BIGINT, turnover: DOUBLE, transactions: BIGINT>>"
)

LISTING_LOADS_DDL = "load_id BIGINT, market STRING, file_name STRING, loaded_at TIMESTAMP, content BINARY"
CORPORATE_ACTIONS_DDL = "market STRING, symbol STRING, ex_date DATE, cash_dividend DOUBLE, stock_ratio DOUBLE"

# Table name -> stored DDL.
TABLE_DDL = {
    "bars": BARS_DDL,
    "margin_book": MARGIN_DDL,
    "day_trades": DAY_TRADES_DDL,
    "inst_flows": INST_FLOWS_DDL,
    "listings": LISTINGS_DDL,
    "landed_reports": LANDED_REPORTS_DDL,
    "no_data_days": NO_DATA_DAYS_DDL,
    "listing_pages": LISTING_PAGES_DDL,
    "industry_ids": INDUSTRY_IDS_DDL,
    "security_master": SECURITY_MASTER_DDL,
    "month_docs": MONTH_DOCS_DDL,
    "listing_loads": LISTING_LOADS_DDL,
    "corporate_actions": CORPORATE_ACTIONS_DDL,
}

# The five tables a user queries, in their usual order.
LAKE_VIEWS = ("bars", "margin_book", "day_trades", "inst_flows", "listings")

# The four daily fact tables keyed by (date, market, symbol).
FACT_TABLES = ("bars", "margin_book", "day_trades", "inst_flows")

# Report dataset name -> the lake table it lands in.
DATASET_TABLE = {
    "price": "bars",
    "margin": "margin_book",
    "day_trading": "day_trades",
    "legal_person": "inst_flows",
}
DATASETS = tuple(DATASET_TABLE)
MARKETS = ("twse", "tpex")

FACT_KEY = ["date", "market", "symbol"]
SERIES_KEY = ["market", "symbol"]


def struct_type(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])
