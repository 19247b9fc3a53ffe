-- First benchmark group (by precedence) that lists each portfolio.
WITH assign AS (SELECT portfolio_key, portfolio_code, arg_min(benchmark, ord) AS benchmark
   FROM (SELECT portfolio_key, portfolio_code, unnest(member_of) AS benchmark FROM portfolio_catalog) x
   JOIN benchmark_groups USING (benchmark) GROUP BY portfolio_key, portfolio_code)
SELECT portfolio_key, portfolio_code, benchmark FROM assign
