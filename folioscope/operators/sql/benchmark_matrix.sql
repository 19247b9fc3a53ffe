-- Country weights of every member of each benchmark group at 2025-03-31, null where absent.
WITH assign AS (SELECT portfolio_key, portfolio_code, arg_min(benchmark, ord) AS benchmark
   FROM (SELECT portfolio_key, portfolio_code, unnest(member_of) AS benchmark FROM portfolio_catalog) x
   JOIN benchmark_groups USING (benchmark) GROUP BY portfolio_key, portfolio_code),
cn AS (SELECT DISTINCT portfolio_code FROM country_nodes WHERE as_of = DATE '2025-03-31'),
members AS (SELECT a.benchmark, a.portfolio_code FROM assign a JOIN cn USING (portfolio_code)),
s AS (SELECT * FROM country_nodes),
w AS (SELECT portfolio_code, as_of, max(source_file) AS source_file FROM s GROUP BY portfolio_code, as_of),
l AS (SELECT DISTINCT ON (s.source_file, s.row_no) s.* FROM s JOIN w USING (portfolio_code, as_of, source_file)),
f AS (SELECT portfolio_code, as_of, min(row_no) AS first_row FROM l GROUP BY portfolio_code, as_of),
h AS (SELECT l.portfolio_code, l.as_of, l.row_no,
        CASE WHEN replace(parent_node, '/', '') = '' THEN asset_id ELSE replace(parent_node, '/', '') END AS region,
        asset_id, CAST(regexp_replace(weight, '%$', '') AS DOUBLE) / 100 AS weight, CAST(regexp_replace(active_weight, '%$', '') AS DOUBLE) / 100 AS active_weight
      FROM l JOIN f USING (portfolio_code, as_of)
      WHERE l.row_no <> f.first_row AND (parent_node = '/' OR regexp_matches(parent_node, '^/[A-Za-z ]+$'))),
lk AS (SELECT portfolio_code, as_of, row_no,
         CASE WHEN region = 'U.S.' THEN 'United States of America' ELSE region END AS region,
         CASE WHEN region = 'U.S.' THEN 'United States of America' ELSE trim(c.country) END AS country,
         weight, active_weight
       FROM h LEFT JOIN country_codes c ON trim(c.alpha3) = h.asset_id),
ck AS (SELECT portfolio_code, as_of, row_no, CASE WHEN country = 'China' THEN 'China' ELSE region END AS region,
         country, weight, active_weight FROM lk
       WHERE region IS NOT NULL AND country IS NOT NULL AND weight IS NOT NULL AND active_weight IS NOT NULL),
expo AS (SELECT portfolio_code, as_of, region, country, sum(active_weight) AS active_weight FROM ck
         GROUP BY portfolio_code, as_of, region, country),
wt AS (SELECT m.benchmark, m.portfolio_code, e.region, e.country, e.active_weight
       FROM expo e JOIN members m USING (portfolio_code) WHERE e.as_of = DATE '2025-03-31'),
keys AS (SELECT DISTINCT benchmark, region, country FROM wt)
SELECT k.benchmark, k.region, k.country, m.portfolio_code, wt.active_weight
FROM keys k JOIN members m USING (benchmark)
LEFT JOIN wt ON wt.benchmark = k.benchmark AND wt.region = k.region AND wt.country = k.country
            AND wt.portfolio_code = m.portfolio_code
