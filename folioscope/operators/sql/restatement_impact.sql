-- Sector figures of the two greatest files of each restated stock-specific export.
WITH s AS (SELECT * FROM holding_rows WHERE report = 'specific'),
f AS (SELECT *, row_number() OVER (PARTITION BY portfolio_code, as_of ORDER BY source_file DESC) AS place
      FROM (SELECT DISTINCT portfolio_code, as_of, source_file FROM s)),
p AS (SELECT portfolio_code, as_of, max(source_file) AS current_file, min(source_file) AS displaced_file
      FROM f WHERE place <= 2 GROUP BY ALL HAVING count(*) = 2),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.*, place, current_file, displaced_file
      FROM s JOIN f USING (portfolio_code, as_of, source_file) JOIN p USING (portfolio_code, as_of) WHERE place <= 2)
SELECT portfolio_code, as_of, coalesce(gics_sector_name, 'Cash & Others') AS gics_sector_name, current_file, displaced_file,
  CAST(coalesce(sum(CAST(regexp_replace(avg_active_weight, '%$', '') AS DECIMAL(30,12)) * 0.01) FILTER (WHERE place = 1), 0) AS DOUBLE) AS active_weight,
  CAST(coalesce(sum(CAST(regexp_replace(avg_active_weight, '%$', '') AS DECIMAL(30,12)) * 0.01) FILTER (WHERE place = 1), 0) - coalesce(sum(CAST(regexp_replace(avg_active_weight, '%$', '') AS DECIMAL(30,12)) * 0.01) FILTER (WHERE place = 2), 0) AS DOUBLE) AS active_weight_change,
  CAST(coalesce(sum(CAST(regexp_replace(cum_specific, '%$', '') AS DECIMAL(30,12)) * 0.01) FILTER (WHERE place = 1), 0) AS DOUBLE) AS specific,
  CAST(coalesce(sum(CAST(regexp_replace(cum_specific, '%$', '') AS DECIMAL(30,12)) * 0.01) FILTER (WHERE place = 1), 0) - coalesce(sum(CAST(regexp_replace(cum_specific, '%$', '') AS DECIMAL(30,12)) * 0.01) FILTER (WHERE place = 2), 0) AS DOUBLE) AS specific_change,
  CAST(coalesce(sum(CAST(regexp_replace(cum_active_return, '%$', '') AS DECIMAL(30,12)) * 0.01) FILTER (WHERE place = 1), 0) AS DOUBLE) AS total_active,
  CAST(coalesce(sum(CAST(regexp_replace(cum_active_return, '%$', '') AS DECIMAL(30,12)) * 0.01) FILTER (WHERE place = 1), 0) - coalesce(sum(CAST(regexp_replace(cum_active_return, '%$', '') AS DECIMAL(30,12)) * 0.01) FILTER (WHERE place = 2), 0) AS DOUBLE) AS total_active_change
FROM l WHERE NOT contains(asset_name, 'Total') GROUP BY 1, 2, 3, 4, 5
