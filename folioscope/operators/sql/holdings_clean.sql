-- The winning stock-specific export without subtotal or unnamed lines, percents parsed.
WITH s AS (SELECT * FROM holding_rows WHERE report = 'specific'),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file))
SELECT portfolio_code, as_of, row_no, asset_name, coalesce(gics_sector_name, 'Cash & Others') AS gics_sector_name,
  periods_in_portfolio, periods_in_benchmark,
  CAST(regexp_replace(avg_portfolio_weight, '%$', '') AS DOUBLE) / 100 AS avg_portfolio_weight,
  CAST(regexp_replace(avg_active_weight, '%$', '') AS DOUBLE) / 100 AS avg_active_weight,
  CAST(regexp_replace(cum_active_return, '%$', '') AS DOUBLE) / 100 AS cum_active_return,
  CAST(regexp_replace(cum_country, '%$', '') AS DOUBLE) / 100 AS cum_country,
  CAST(regexp_replace(cum_industry, '%$', '') AS DOUBLE) / 100 AS cum_industry,
  CAST(regexp_replace(cum_risk_indices, '%$', '') AS DOUBLE) / 100 AS cum_risk_indices,
  CAST(regexp_replace(cum_specific, '%$', '') AS DOUBLE) / 100 AS cum_specific,
  CAST(regexp_replace(cum_currency, '%$', '') AS DOUBLE) / 100 AS cum_currency,
  CAST(regexp_replace(cum_world, '%$', '') AS DOUBLE) / 100 AS cum_world
FROM l WHERE asset_name IS NOT NULL AND NOT contains(asset_name, 'Total')
