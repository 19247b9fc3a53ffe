-- Stored sector history with each landed snapshot replacing its whole date.
WITH s AS (SELECT * FROM report_cells WHERE report = 'sector_positioning'),
w AS (SELECT portfolio_code, as_of, report, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of, report),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, report, source_file)
      WHERE len(s.cells) <= len(s.headers)),
inc AS (SELECT portfolio_code, as_of, cells[1] AS series, CAST(regexp_replace(cells[list_position(headers, 'Active Exposure')], '%$', '') AS DOUBLE) / 100 AS value
        FROM l WHERE portfolio_code IN (SELECT portfolio_code FROM portfolio_catalog WHERE keeps_sector_history)),
stored AS (SELECT portfolio_code, as_of, series, value FROM history_points WHERE history = 'sector')
SELECT portfolio_code, as_of, series, value FROM stored
WHERE (portfolio_code, as_of) NOT IN (SELECT DISTINCT portfolio_code, as_of FROM inc)
UNION ALL SELECT portfolio_code, as_of, series, value FROM inc
