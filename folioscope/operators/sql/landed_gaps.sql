-- Catalog reports that never landed for a portfolio and date that landed something.
WITH u AS (
  SELECT portfolio_code, as_of, report, source_file, row_no, loaded_at FROM holding_rows
  UNION ALL SELECT portfolio_code, as_of, report, source_file, row_no, loaded_at FROM factor_rows
  UNION ALL SELECT portfolio_code, as_of, report, source_file, row_no, loaded_at FROM report_cells
  UNION ALL SELECT portfolio_code, as_of, 'country_exposure' AS report, source_file, row_no, loaded_at FROM country_nodes),
present AS (SELECT DISTINCT portfolio_code, as_of, report FROM u),
pairs AS (SELECT DISTINCT portfolio_code, as_of FROM present),
expected AS (SELECT DISTINCT portfolio_code, r.report AS report
             FROM (SELECT portfolio_code, unnest(reports) AS r FROM portfolio_catalog) x
             WHERE r.report NOT IN ('as_return_decomp', 'as_return_attribution'))
SELECT p.portfolio_code, p.as_of, e.report FROM pairs p JOIN expected e USING (portfolio_code)
EXCEPT SELECT portfolio_code, as_of, report FROM present
