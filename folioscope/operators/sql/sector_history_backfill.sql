-- Sector history rebuilt from the month-end sector snapshots of 2023-01 to 2025-06.
WITH s AS (SELECT * FROM report_cells WHERE report = 'sector_positioning' AND as_of BETWEEN DATE '2023-01-31' AND DATE '2025-06-30' AND as_of = last_day(as_of)),
w AS (SELECT portfolio_code, as_of, report, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of, report),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, report, source_file)
      WHERE len(s.cells) <= len(s.headers))
SELECT portfolio_code, as_of, cells[1] AS series, CAST(regexp_replace(cells[list_position(headers, 'Active Exposure')], '%$', '') AS DOUBLE) / 100 AS value
FROM l WHERE portfolio_code IN (SELECT portfolio_code FROM portfolio_catalog WHERE keeps_sector_history)
