-- Each portfolio's supplied mean predicted beta per date.
WITH s AS (SELECT * FROM report_cells WHERE report = 'beta'),
w AS (SELECT portfolio_code, as_of, report, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of, report),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, report, source_file)
      WHERE len(s.cells) <= len(s.headers)),
b AS (SELECT portfolio_code, as_of, first(cells[2] ORDER BY row_no) FILTER (WHERE cells[1] = 'Mean') AS beta
      FROM l GROUP BY portfolio_code, as_of)
SELECT b.portfolio_code, b.as_of, c.portfolio_name, CAST(b.beta AS DOUBLE) AS beta
FROM b LEFT JOIN portfolio_catalog c ON c.portfolio_code = b.portfolio_code
