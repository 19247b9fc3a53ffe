-- One portfolio's sector history with its first stock-specific date replaced.
WITH t AS (SELECT portfolio_code, as_of FROM holding_rows WHERE report = 'specific'
           ORDER BY portfolio_code COLLATE "C", as_of LIMIT 1),
s AS (SELECT h.* FROM holding_rows h JOIN t USING (portfolio_code, as_of) WHERE h.report = 'specific'),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file)),
patch AS (SELECT portfolio_code, as_of, coalesce(gics_sector_name, 'Cash & Others') AS series,
            coalesce(sum(CAST(regexp_replace(avg_active_weight, '%$', '') AS DOUBLE) / 100), 0) AS value
          FROM l WHERE asset_name IS NOT NULL AND NOT contains(asset_name, 'Total')
          GROUP BY portfolio_code, as_of, coalesce(gics_sector_name, 'Cash & Others'))
SELECT h.portfolio_code, h.as_of, h.series, h.value FROM history_points h JOIN t USING (portfolio_code)
WHERE h.history = 'sector' AND h.as_of <> t.as_of
UNION ALL SELECT portfolio_code, as_of, series, value FROM patch
