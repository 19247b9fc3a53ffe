-- Stated sector subtotals against the sums of their detail lines.
WITH w AS (SELECT portfolio_code, as_of, report, max(source_file) AS source_file FROM holding_rows GROUP BY ALL),
l AS (SELECT DISTINCT ON (h.source_file, h.row_no) h.* FROM holding_rows h JOIN w USING (portfolio_code, as_of, report, source_file)),
u AS (SELECT * FROM l UNPIVOT INCLUDE NULLS (cell FOR measure IN (avg_portfolio_weight, avg_active_weight, cum_active_return, cum_country, cum_industry, cum_risk_indices, cum_specific, cum_currency, cum_world))),
v AS (SELECT *, CAST(regexp_replace(cell, '%$', '') AS DECIMAL(30,12)) * 0.01 AS v, asset_name = gics_sector_name || ' Total' AS is_subtotal FROM u),
d AS (SELECT portfolio_code, as_of, report, gics_sector_name, measure, sum(v) AS summed
      FROM v WHERE NOT is_subtotal GROUP BY ALL)
SELECT portfolio_code, as_of, report, row_no, measure, gics_sector_name, CAST(v AS DOUBLE) AS stated,
  CAST(coalesce(summed, 0) AS DOUBLE) AS summed, CAST(v - coalesce(summed, 0) AS DOUBLE) AS difference
FROM v LEFT JOIN d USING (portfolio_code, as_of, report, gics_sector_name, measure) WHERE is_subtotal
