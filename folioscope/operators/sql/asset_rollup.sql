-- One row per asset of the winning top-bottom export, cash excluded.
WITH s AS (SELECT * FROM holding_rows WHERE report = 'factors_top_bottom_by_factor'),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file)),
r AS (
  SELECT portfolio_code, as_of, asset_id, asset_name, gics_sector_name AS gics_sector,
    CAST(coalesce(sum(periods_in_portfolio), 0) AS BIGINT) AS periods_in_portfolio,
    CAST(coalesce(sum(periods_in_benchmark), 0) AS BIGINT) AS periods_in_benchmark,
    coalesce(sum(CAST(regexp_replace(avg_active_weight, '%$', '') AS DECIMAL(30,12)) * 0.01), 0) AS average_active_weight,
    coalesce(sum(CAST(regexp_replace(cum_specific, '%$', '') AS DECIMAL(30,12)) * 0.01), 0) AS selection,
    coalesce(sum(CAST(regexp_replace(cum_active_return, '%$', '') AS DECIMAL(30,12)) * 0.01), 0) AS total
  FROM l
  WHERE asset_name IS NOT NULL AND NOT contains(asset_name, 'Total')
    AND asset_id IS NOT NULL AND gics_sector_name IS NOT NULL AND gics_sector_name <> 'Cash'
  GROUP BY portfolio_code, as_of, asset_id, asset_name, gics_sector_name)
SELECT portfolio_code, as_of, asset_id, asset_name, gics_sector, periods_in_portfolio, periods_in_benchmark,
  CAST(average_active_weight AS DOUBLE) AS average_active_weight, CAST(selection AS DOUBLE) AS selection,
  CAST(total AS DOUBLE) AS total
FROM r
