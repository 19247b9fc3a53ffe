-- Holding status of each cleaned stock-specific line.
WITH s AS (SELECT * FROM holding_rows WHERE report = 'specific'),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file))
SELECT portfolio_code, as_of, row_no, asset_name, coalesce(gics_sector_name, 'Cash & Others') AS gics_sector_name,
  CASE WHEN periods_in_benchmark = 0 THEN 'Out of Bmk Stock'
       WHEN periods_in_portfolio = 0 THEN 'Bmk Stock Not Held'
       ELSE 'Bmk Stock Held' END AS status
FROM l WHERE asset_name IS NOT NULL AND NOT contains(asset_name, 'Total')
