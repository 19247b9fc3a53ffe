-- Sampled monthly contribution per factor plus the year-to-date total row.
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
c AS (SELECT *, replace(replace(replace(replace(replace(h, ' Net Contribution ', ''), 'Return', ''), '% ', ''), '(', ''), ')', '') AS ch FROM e),
act AS (SELECT portfolio_code, as_of, row_no, first(cells[i] ORDER BY i) AS active_cum FROM c
        WHERE ch = 'Active Period Cumulative' GROUP BY portfolio_code, as_of, row_no),
per AS (SELECT portfolio_code, as_of, row_no, period, left(ch, length(ch) - 7) AS factor, cells[i] AS period_cell
        FROM c WHERE ends_with(ch, ' Period')),
cum AS (SELECT portfolio_code, as_of, row_no, left(ch, length(ch) - 18) AS factor, first(cells[i] ORDER BY i) AS cum_cell
        FROM c WHERE ends_with(ch, ' Period Cumulative') GROUP BY portfolio_code, as_of, row_no, left(ch, length(ch) - 18)),
lastrow AS (SELECT portfolio_code, as_of, max(row_no) AS row_no FROM per GROUP BY portfolio_code, as_of)
SELECT per.portfolio_code, per.as_of, strftime(per.period, '%Y-%m-%d') AS period, false AS is_total, per.factor,
  CAST(regexp_replace(per.period_cell, '%$', '') AS DOUBLE) / 100 AS value, CAST(regexp_replace(act.active_cum, '%$', '') AS DOUBLE) / 100 AS active_cumulative
FROM per LEFT JOIN act USING (portfolio_code, as_of, row_no)
UNION ALL
SELECT per.portfolio_code, per.as_of, 'Total FYTD' AS period, true AS is_total, per.factor,
  CAST(regexp_replace(cum.cum_cell, '%$', '') AS DOUBLE) / 100 AS value, CAST(regexp_replace(act.active_cum, '%$', '') AS DOUBLE) / 100 AS active_cumulative
FROM per JOIN lastrow USING (portfolio_code, as_of, row_no)
LEFT JOIN cum USING (portfolio_code, as_of, row_no, factor)
LEFT JOIN act USING (portfolio_code, as_of, row_no)
