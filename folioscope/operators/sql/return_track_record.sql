-- Latest and first stated return of every date and series over all exports.
WITH s AS (SELECT * FROM report_cells WHERE report = 'time_series_return_attr'),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY ALL),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file)
      WHERE len(s.cells) <= len(s.headers)),
d AS (SELECT *, CASE WHEN regexp_matches(cells[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN CAST(try_strptime(cells[1], '%Y-%m-%d') AS DATE) END AS date FROM l),
e AS (SELECT portfolio_code, as_of, row_no, date, unnest(headers) AS h, generate_subscripts(headers, 1) AS i, cells
      FROM d WHERE date IS NOT NULL),
v AS (SELECT portfolio_code, as_of, row_no, date,
        replace(replace(replace(replace(h, 'Net', ''), 'Period', ''), '[', ''), '] ', '') AS series,
        CAST(regexp_replace(cells[i], '%$', '') AS DECIMAL(30,12)) * 0.01 AS value
      FROM e WHERE i > 1 AND cells[i] IS NOT NULL),
o AS (SELECT portfolio_code, as_of, date, series, arg_max(value, row_no) AS value FROM v GROUP BY ALL)
SELECT portfolio_code, date, series, CAST(arg_max(value, as_of) AS DOUBLE) AS value, max(as_of) AS reported_as_of,
  CAST(arg_min(value, as_of) AS DOUBLE) AS first_value,
  CAST(arg_max(value, as_of) - arg_min(value, as_of) AS DOUBLE) AS revision, count(*) AS n_reports
FROM o GROUP BY portfolio_code, date, series
