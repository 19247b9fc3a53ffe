-- Standard and total portfolio indicators in one table.
WITH s AS (SELECT * FROM report_cells WHERE report IN ('port_sum', 'as_return_table')),
w AS (SELECT portfolio_code, as_of, report, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of, report),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, report, source_file)
      WHERE len(s.cells) <= len(s.headers)),
ps AS (SELECT portfolio_code, as_of,
    first(cells[2] ORDER BY row_no) FILTER (WHERE cells[1] = 'Active Share') AS active_share,
    first(cells[2] ORDER BY row_no) FILTER (WHERE cells[1] = 'Active Risk') AS active_risk,
    first(cells[2] ORDER BY row_no) FILTER (WHERE cells[1] = 'Predicted Beta') AS predicted_beta
  FROM l WHERE report = 'port_sum' GROUP BY portfolio_code, as_of),
rt AS (SELECT portfolio_code, as_of,
    count(*) FILTER (WHERE cells[1] = 'Allocation') AS n_allocation,
    first(cells[2] ORDER BY row_no) FILTER (WHERE cells[1] = 'Allocation') AS allocation,
    count(*) FILTER (WHERE cells[1] = 'Selection') AS n_selection,
    first(cells[2] ORDER BY row_no) FILTER (WHERE cells[1] = 'Selection') AS selection,
    count(*) FILTER (WHERE cells[1] = 'Currency') AS n_currency,
    first(cells[2] ORDER BY row_no) FILTER (WHERE cells[1] = 'Currency') AS currency
  FROM l WHERE report = 'as_return_table' GROUP BY portfolio_code, as_of),
std AS (SELECT ps.portfolio_code, ps.as_of, c.portfolio_name,
    CAST(regexp_replace(ps.active_share, '%$', '') AS DOUBLE) / 100 AS active_share, CAST(regexp_replace(ps.active_risk, '%$', '') AS DOUBLE) / 100 AS active_risk,
    CAST(ps.predicted_beta AS DOUBLE) AS predicted_beta,
    CASE WHEN rt.portfolio_code IS NULL THEN NULL WHEN rt.n_allocation = 0 THEN 0 ELSE CAST(regexp_replace(rt.allocation, '%$', '') AS DOUBLE) / 100 END AS allocation,
    CASE WHEN rt.portfolio_code IS NULL THEN NULL WHEN rt.n_selection = 0 THEN 0 ELSE CAST(regexp_replace(rt.selection, '%$', '') AS DOUBLE) / 100 END AS selection,
    CASE WHEN rt.portfolio_code IS NULL THEN NULL WHEN rt.n_currency = 0 THEN 0 ELSE CAST(regexp_replace(rt.currency, '%$', '') AS DOUBLE) / 100 END AS currency
  FROM ps JOIN portfolio_catalog c ON c.portfolio_code = ps.portfolio_code AND c.kind = 'standard'
  LEFT JOIN rt ON rt.portfolio_code = ps.portfolio_code AND rt.as_of = ps.as_of),
tot AS (SELECT ps.portfolio_code, ps.as_of, c.portfolio_name,
    CAST(regexp_replace(ps.active_share, '%$', '') AS DOUBLE) / 100 AS active_share, CAST(regexp_replace(ps.active_risk, '%$', '') AS DOUBLE) / 100 AS active_risk,
    CAST(ps.predicted_beta AS DOUBLE) AS predicted_beta
  FROM ps JOIN portfolio_catalog c ON c.portfolio_code = ps.portfolio_code AND c.kind = 'total')
SELECT * FROM std UNION ALL BY NAME SELECT * FROM tot
