"""Reference SQL for the industry and security dimensions (DuckDB dialect)."""

from __future__ import annotations

INDUSTRY_DIMENSION_SQL = """
SELECT industry_id, industry FROM industry_ids
UNION ALL
SELECT (SELECT coalesce(max(industry_id), 0) FROM industry_ids) + row_number() OVER (ORDER BY industry) AS industry_id, industry
FROM (SELECT DISTINCT industry FROM listings WHERE industry IS NOT NULL AND industry <> ''
      AND industry NOT IN (SELECT industry FROM industry_ids))
"""

SECURITY_MASTER_MERGE_SQL = f"""
WITH choice AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY listing_date ASC NULLS LAST, market, name,
                                               industry NULLS FIRST) AS rn
                 FROM listings WHERE symbol IS NOT NULL) WHERE rn = 1
), ind AS (SELECT industry, min(industry_id) AS industry_id FROM ({INDUSTRY_DIMENSION_SQL}) GROUP BY industry)
SELECT symbol, name, listing_date, market_id, industry_id FROM security_master
UNION ALL
SELECT c.symbol, c.name, c.listing_date, CAST(CASE WHEN contains(c.market, '上市') THEN 0 ELSE 1 END AS INTEGER),
       CASE WHEN c.industry = '' THEN NULL ELSE i.industry_id END
FROM choice c LEFT JOIN ind i ON i.industry = c.industry
WHERE c.symbol NOT IN (SELECT symbol FROM security_master)
"""
