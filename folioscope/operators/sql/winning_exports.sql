-- Per portfolio, date and report: files arrived, the winner, the latest-landed file.
WITH u AS (
  SELECT portfolio_code, as_of, report, source_file, row_no, loaded_at FROM holding_rows
  UNION ALL SELECT portfolio_code, as_of, report, source_file, row_no, loaded_at FROM factor_rows
  UNION ALL SELECT portfolio_code, as_of, report, source_file, row_no, loaded_at FROM report_cells
  UNION ALL SELECT portfolio_code, as_of, 'country_exposure' AS report, source_file, row_no, loaded_at FROM country_nodes),
f AS (SELECT portfolio_code, as_of, report, source_file, count(DISTINCT row_no) AS n_lines,
        max(loaded_at) AS last_at, min(loaded_at) AS first_at
      FROM u GROUP BY portfolio_code, as_of, report, source_file)
SELECT portfolio_code, as_of, report, count(*) AS n_exports, max(source_file) AS winning_file,
  first(n_lines ORDER BY source_file DESC) AS n_lines,
  first(source_file ORDER BY last_at DESC, source_file DESC) AS latest_file,
  max(source_file) = first(source_file ORDER BY last_at DESC, source_file DESC) AS winner_is_latest,
  min(first_at) AS first_loaded_at
FROM f GROUP BY portfolio_code, as_of, report
