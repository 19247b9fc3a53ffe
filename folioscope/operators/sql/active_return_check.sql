-- Active return that six exports state, against the return decomposition's figure.
WITH decomposition AS (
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
SELECT portfolio_code, as_of, left(ch, length(ch) - 18) AS factor, cells[i] AS text
FROM c WHERE ends_with(ch, ' Period Cumulative')
),
x AS (
  SELECT portfolio_code, as_of, report, source_file, row_no, cum_active_return AS text, asset_name IS NULL AS states
  FROM holding_rows WHERE report IN ('specific', 'factors_top_bottom_by_factor')
  UNION ALL
  SELECT portfolio_code, as_of, report, source_file, row_no, contribution,
    coalesce(source_of_return = 'Total' AND parent_node = '/', false)
  FROM factor_rows WHERE report IN ('industry_factor', 'style_factor', 'country_factor')),
f AS (SELECT *, source_file = max(source_file) OVER (PARTITION BY portfolio_code, as_of, report) AS wins FROM x),
o AS (SELECT DISTINCT ON (portfolio_code, as_of, report) portfolio_code, as_of, report, text FROM f WHERE wins AND states
      ORDER BY portfolio_code, as_of, report, row_no DESC),
a AS (SELECT * FROM o UNION ALL
      SELECT portfolio_code, as_of, 'factors_return_decomp_by_factor', text FROM decomposition WHERE factor = 'Active'),
v AS (SELECT portfolio_code, as_of, report, CAST(regexp_replace(text, '%$', '') AS DECIMAL(30,12)) * 0.01 AS figure FROM a)
SELECT v.portfolio_code, v.as_of, v.report, CAST(v.figure AS DOUBLE) AS active_return,
  CAST(v.figure - b.figure AS DOUBLE) AS difference
FROM v LEFT JOIN v b ON b.portfolio_code = v.portfolio_code AND b.as_of = v.as_of
  AND b.report = 'factors_return_decomp_by_factor'
