-- Per-asset exposures from both style exports, keyed by asset name.
WITH s AS (SELECT * FROM report_cells WHERE report IN ('facs', 'facs_activeExp')),
w AS (SELECT portfolio_code, as_of, report, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of, report),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, report, source_file)
      WHERE len(s.cells) <= len(s.headers)),
e AS (SELECT portfolio_code, as_of, report, row_no, cells, unnest(headers) AS h, generate_subscripts(headers, 1) AS i FROM l),
c AS (SELECT *, CASE WHEN report = 'facs' THEN replace(replace(h, 'FaCS ', ''), ' - Active', '') ELSE h END AS ch FROM e),
n AS (SELECT portfolio_code, as_of, report, row_no, first(cells[i] ORDER BY i) FILTER (WHERE ch = 'Asset Name') AS asset_name
      FROM c GROUP BY portfolio_code, as_of, report, row_no)
SELECT portfolio_code, as_of, report, row_no, n.asset_name, ch AS exposure, CAST(cells[i] AS DOUBLE) AS value
FROM c JOIN n USING (portfolio_code, as_of, report, row_no)
WHERE ch NOT IN ('Asset ID', 'Asset Name')
