-- Period and cumulative cells per line and factor, selected by header suffix.
WITH s AS (SELECT * FROM report_cells WHERE report = 'factors_return_decomp_by_factor' AND row_no >= 4),
w AS (SELECT portfolio_code, as_of, report, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of, report),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, report, source_file)
      WHERE len(s.cells) <= len(s.headers)),
e AS (SELECT portfolio_code, as_of, row_no, cells, unnest(headers) AS h, generate_subscripts(headers, 1) AS i FROM l),
c AS (SELECT *, replace(replace(replace(replace(replace(h, ' Net Contribution ', ''), 'Return', ''), '% ', ''), '(', ''), ')', '') AS ch FROM e)
SELECT portfolio_code, as_of, row_no,
  CASE WHEN ends_with(ch, ' Period Cumulative') THEN left(ch, length(ch) - 18) ELSE left(ch, length(ch) - 7) END AS factor,
  CASE WHEN ends_with(ch, ' Period Cumulative') THEN 'Cumulative' ELSE 'Period' END AS measure,
  cells[i] AS cell
FROM c WHERE ends_with(ch, ' Period Cumulative') OR ends_with(ch, ' Period')
