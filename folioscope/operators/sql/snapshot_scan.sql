-- Winning sector-positioning lines at every month-end of 2023-01 to 2025-06.
WITH s AS (SELECT * FROM report_cells WHERE report = 'sector_positioning'
           AND as_of BETWEEN DATE '2023-01-31' AND DATE '2025-06-30' AND as_of = last_day(as_of)),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file))
SELECT portfolio_code, as_of, row_no, headers, cells FROM l
