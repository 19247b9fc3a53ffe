-- Each factor's cumulative contribution on the last sampled line.
WITH s AS (SELECT * FROM report_cells WHERE report = 'factors_return_decomp_by_factor' AND row_no >= 4),
w AS (SELECT portfolio_code, as_of, report, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of, report),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, report, source_file)
      WHERE len(s.cells) <= len(s.headers)),
d AS (SELECT *, CASE WHEN regexp_matches(cells[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN CAST(try_strptime(cells[1], '%Y-%m-%d') AS DATE) END AS date FROM l),
k0 AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS period FROM d WHERE date IS NOT NULL),
k1 AS (SELECT *, max(date) OVER (PARTITION BY portfolio_code, as_of, period) AS latest FROM k0),
k AS (SELECT * EXCLUDE (latest) FROM k1 WHERE date = latest),
e AS (SELECT portfolio_code, as_of, row_no, period, cells, unnest(headers) AS h, generate_subscripts(headers, 1) AS i FROM k),
lastrow AS (SELECT portfolio_code, as_of, max(row_no) AS row_no FROM k GROUP BY portfolio_code, as_of),
c AS (SELECT e.*, replace(replace(replace(replace(replace(h, ' Net Contribution ', ''), 'Return', ''), '% ', ''), '(', ''), ')', '') AS ch FROM e JOIN lastrow USING (portfolio_code, as_of, row_no))
SELECT portfolio_code, as_of, left(ch, length(ch) - 18) AS factor, CAST(regexp_replace(cells[i], '%$', '') AS DOUBLE) / 100 AS contribution
FROM c WHERE ends_with(ch, ' Period Cumulative')
