-- Assets and weight that two portfolios of one benchmark group have in common.
WITH s AS (SELECT * FROM holding_rows WHERE report = 'factors_top_bottom_by_factor'),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY ALL),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file)),
g AS (SELECT portfolio_code, arg_min(benchmark, ord) AS benchmark
      FROM (SELECT portfolio_key, portfolio_code, unnest(member_of) AS benchmark FROM portfolio_catalog)
      JOIN benchmark_groups USING (benchmark) GROUP BY portfolio_key, portfolio_code),
h AS (SELECT l.as_of, g.benchmark, l.portfolio_code, l.asset_id,
        sum(CAST(regexp_replace(avg_portfolio_weight, '%$', '') AS DECIMAL(30,12)) * 0.01) AS weight
      FROM l JOIN (SELECT DISTINCT * FROM g) g USING (portfolio_code)
      WHERE NOT contains(asset_name, 'Total') AND asset_id IS NOT NULL AND gics_sector_name <> 'Cash'
      GROUP BY ALL HAVING weight > 0)
SELECT a.as_of, a.benchmark, a.portfolio_code AS portfolio_a, b.portfolio_code AS portfolio_b, count(*) AS n_shared,
  CAST(sum(least(a.weight, b.weight)) AS DOUBLE) AS overlap
FROM h a JOIN h b ON a.as_of = b.as_of AND a.benchmark = b.benchmark AND a.asset_id = b.asset_id
  AND a.portfolio_code < b.portfolio_code
GROUP BY ALL
