-- Ranking input: the winning top-bottom export without subtotal or unnamed lines.
WITH s AS (SELECT * FROM holding_rows WHERE report = 'factors_top_bottom_by_factor'),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file))
SELECT portfolio_code, as_of, row_no, asset_id, asset_name, gics_sector_name,
  periods_in_portfolio, periods_in_benchmark,
  CAST(regexp_replace(avg_active_weight, '%$', '') AS DOUBLE) / 100 AS avg_active_weight,
  CAST(regexp_replace(cum_specific, '%$', '') AS DOUBLE) / 100 AS cum_specific,
  CAST(regexp_replace(cum_active_return, '%$', '') AS DOUBLE) / 100 AS cum_active_return
FROM l WHERE asset_name IS NOT NULL AND NOT contains(asset_name, 'Total')
