-- Year-to-date figures of each asset minus those at the previous report date of the fiscal year.
WITH s AS (SELECT * FROM holding_rows WHERE report = 'factors_top_bottom_by_factor'),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY ALL),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file)),
a AS (
  SELECT portfolio_code, as_of, asset_id,
    coalesce(sum(CAST(regexp_replace(avg_active_weight, '%$', '') AS DECIMAL(30,12)) * 0.01), 0) AS weight,
    coalesce(sum(CAST(regexp_replace(cum_specific, '%$', '') AS DECIMAL(30,12)) * 0.01), 0) AS selection,
    coalesce(sum(CAST(regexp_replace(cum_active_return, '%$', '') AS DECIMAL(30,12)) * 0.01), 0) AS total
  FROM l WHERE NOT contains(asset_name, 'Total') AND asset_id IS NOT NULL AND gics_sector_name <> 'Cash'
  GROUP BY ALL),
d AS (SELECT portfolio_code, as_of,
        (SELECT max(b.as_of) FROM (SELECT DISTINCT portfolio_code, as_of FROM a) b
         WHERE b.portfolio_code = c.portfolio_code AND b.as_of < c.as_of
           AND year(b.as_of - INTERVAL 3 MONTH) = year(c.as_of - INTERVAL 3 MONTH)) AS previous_as_of
      FROM (SELECT DISTINCT portfolio_code, as_of FROM a) c),
k AS (SELECT d.*, asset_id FROM d JOIN a USING (portfolio_code, as_of)
      UNION SELECT d.*, asset_id FROM d JOIN a ON a.portfolio_code = d.portfolio_code AND a.as_of = d.previous_as_of)
SELECT k.portfolio_code, k.as_of, k.asset_id, k.previous_as_of,
  CAST(coalesce(n.selection, 0) - coalesce(p.selection, 0) AS DOUBLE) AS selection,
  CAST(coalesce(n.total, 0) - coalesce(p.total, 0) AS DOUBLE) AS total
FROM k LEFT JOIN a n ON n.portfolio_code = k.portfolio_code AND n.as_of = k.as_of AND n.asset_id = k.asset_id
LEFT JOIN a p ON p.portfolio_code = k.portfolio_code AND p.as_of = k.previous_as_of AND p.asset_id = k.asset_id
