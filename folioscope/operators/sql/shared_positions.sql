-- Portfolios over- and underweight in each asset and date.
WITH s AS (SELECT * FROM holding_rows WHERE report = 'factors_top_bottom_by_factor'),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY ALL),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file)),
a AS (
  SELECT portfolio_code, as_of, asset_id,
    coalesce(sum(CAST(regexp_replace(avg_active_weight, '%$', '') AS DECIMAL(30,12)) * 0.01), 0) AS weight,
    coalesce(sum(CAST(regexp_replace(cum_specific, '%$', '') AS DECIMAL(30,12)) * 0.01), 0) AS selection,
    coalesce(sum(CAST(regexp_replace(cum_active_return, '%$', '') AS DECIMAL(30,12)) * 0.01), 0) AS total
  FROM l WHERE NOT contains(asset_name, 'Total') AND asset_id IS NOT NULL AND gics_sector_name <> 'Cash'
  GROUP BY ALL)
SELECT as_of, asset_id, count(*) AS n_portfolios, count(*) FILTER (WHERE weight > 0) AS n_overweight,
  count(*) FILTER (WHERE weight < 0) AS n_underweight, CAST(sum(weight) AS DOUBLE) / count(*) AS mean_active_weight
FROM a GROUP BY as_of, asset_id
