-- Every holdings line with its nine percent measures as fractions.
SELECT portfolio_code, as_of, report, source_file, row_no,
  CAST(regexp_replace(avg_portfolio_weight, '%$', '') AS DOUBLE) / 100 AS avg_portfolio_weight,
  CAST(regexp_replace(avg_active_weight, '%$', '') AS DOUBLE) / 100 AS avg_active_weight,
  CAST(regexp_replace(cum_active_return, '%$', '') AS DOUBLE) / 100 AS cum_active_return,
  CAST(regexp_replace(cum_country, '%$', '') AS DOUBLE) / 100 AS cum_country,
  CAST(regexp_replace(cum_industry, '%$', '') AS DOUBLE) / 100 AS cum_industry,
  CAST(regexp_replace(cum_risk_indices, '%$', '') AS DOUBLE) / 100 AS cum_risk_indices,
  CAST(regexp_replace(cum_specific, '%$', '') AS DOUBLE) / 100 AS cum_specific,
  CAST(regexp_replace(cum_currency, '%$', '') AS DOUBLE) / 100 AS cum_currency,
  CAST(regexp_replace(cum_world, '%$', '') AS DOUBLE) / 100 AS cum_world
FROM holding_rows
