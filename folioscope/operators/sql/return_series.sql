-- Daily return series without statistics lines; Benchmark and later columns parsed.
WITH s AS (SELECT * FROM report_cells WHERE report = 'time_series_return_attr'),
w AS (SELECT portfolio_code, as_of, report, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of, report),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, report, source_file)
      WHERE len(s.cells) <= len(s.headers)),
d AS (SELECT *, CASE WHEN regexp_matches(cells[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN CAST(try_strptime(cells[1], '%Y-%m-%d') AS DATE) END AS date FROM l
      WHERE NOT (contains(cells[1], 'Mean') OR contains(cells[1], 'Std Dev') OR contains(cells[1], 'Min')
                 OR contains(cells[1], 'Max'))),
k AS (SELECT * FROM d WHERE date IS NOT NULL),
e AS (SELECT portfolio_code, as_of, row_no, date, cells, unnest(headers) AS h, generate_subscripts(headers, 1) AS i FROM k),
c AS (SELECT *, replace(replace(replace(replace(h, 'Net', ''), 'Period', ''), '[', ''), '] ', '') AS ch FROM e),
b AS (SELECT portfolio_code, as_of, row_no, min(i) FILTER (WHERE ch = 'Benchmark') AS bmk FROM c
      GROUP BY portfolio_code, as_of, row_no)
SELECT portfolio_code, as_of, date, row_no, ch AS series, cells[i] AS text,
  CASE WHEN b.bmk IS NOT NULL AND i >= b.bmk THEN CAST(regexp_replace(cells[i], '%$', '') AS DOUBLE) / 100 END AS value
FROM c JOIN b USING (portfolio_code, as_of, row_no) WHERE i > 1
