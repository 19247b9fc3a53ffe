-- Headline indicators as they stood after every landing run of a portfolio and date, where they changed.
WITH runs AS (SELECT DISTINCT portfolio_code, as_of, load_id AS run FROM report_cells),
s AS (SELECT c.*, run FROM report_cells c JOIN runs USING (portfolio_code, as_of)
      WHERE load_id <= run AND report IN ('port_sum', 'as_return_table')),
w AS (SELECT portfolio_code, as_of, run, report, max(source_file) AS source_file FROM s GROUP BY ALL),
l AS (SELECT s.* FROM s JOIN w USING (portfolio_code, as_of, run, report, source_file) WHERE len(cells) <= len(headers)),
ps AS (SELECT portfolio_code, as_of, run,
    first(cells[2] ORDER BY row_no) FILTER (WHERE cells[1] = 'Active Share') AS active_share,
    first(cells[2] ORDER BY row_no) FILTER (WHERE cells[1] = 'Active Risk') AS active_risk,
    first(cells[2] ORDER BY row_no) FILTER (WHERE cells[1] = 'Predicted Beta') AS predicted_beta
  FROM l WHERE report = 'port_sum' GROUP BY ALL),
rt AS (SELECT portfolio_code, as_of, run, cells[1] AS label, first(cells[2] ORDER BY row_no) AS text
  FROM l WHERE report = 'as_return_table' GROUP BY ALL),
e AS (SELECT portfolio_code, as_of, run,
    CASE WHEN bool_or(label = 'Allocation') THEN max(CAST(regexp_replace(text, '%$', '') AS DOUBLE) / 100) FILTER (WHERE label = 'Allocation') ELSE 0 END AS allocation,
    CASE WHEN bool_or(label = 'Selection') THEN max(CAST(regexp_replace(text, '%$', '') AS DOUBLE) / 100) FILTER (WHERE label = 'Selection') ELSE 0 END AS selection,
    CASE WHEN bool_or(label = 'Currency') THEN max(CAST(regexp_replace(text, '%$', '') AS DOUBLE) / 100) FILTER (WHERE label = 'Currency') ELSE 0 END AS currency
  FROM (SELECT * REPLACE (CASE WHEN label IN ('Allocation', 'Selection', 'Currency') THEN text END AS text) FROM rt) GROUP BY ALL),
k AS (SELECT portfolio_code, as_of, run, portfolio_key, portfolio_name,
    row(CAST(regexp_replace(active_share, '%$', '') AS DOUBLE) / 100, CAST(regexp_replace(active_risk, '%$', '') AS DOUBLE) / 100,
      TRY_CAST(predicted_beta AS DOUBLE), CASE WHEN kind = 'standard' THEN allocation END,
      CASE WHEN kind = 'standard' THEN selection END, CASE WHEN kind = 'standard' THEN currency END) AS v
  FROM ps JOIN portfolio_catalog USING (portfolio_code) LEFT JOIN e USING (portfolio_code, as_of, run)
  WHERE kind IN ('standard', 'total')),
a AS (SELECT r.portfolio_code, r.as_of, r.run, c.portfolio_key, c.portfolio_name, k.v, CAST(k.v AS VARCHAR) AS t
  FROM runs r JOIN portfolio_catalog c USING (portfolio_code)
  LEFT JOIN k ON k.portfolio_key = c.portfolio_key AND k.as_of = r.as_of AND k.run = r.run),
b AS (SELECT *, lag(t) OVER (PARTITION BY portfolio_key, as_of ORDER BY run) AS before FROM a),
d AS (SELECT *, lead(run) OVER (PARTITION BY portfolio_key, as_of ORDER BY run) AS valid_until FROM b WHERE t IS DISTINCT FROM before)
SELECT portfolio_code, as_of, run AS valid_from, valid_until, portfolio_name, v[1] AS active_share, v[2] AS active_risk,
  v[3] AS predicted_beta, v[4] AS allocation, v[5] AS selection, v[6] AS currency
FROM d WHERE t IS NOT NULL
