"""End-of-day equity-market analytics on Spark.

The package turns exchange reports (prices, margin balances, day trading,
institutional flows and security listings) into typed lake tables and offers
DataFrame operators over them: validated bars, technical indicators, trend and
signal labels, market screens and breadth, flow rankings and divergences,
dimension merges, and completeness and freshness audits.

Every operator takes and returns lazy DataFrames; the caller picks the action.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
