-- Month-end spine per portfolio over the span of its stored history.
WITH span AS (SELECT portfolio_code, min(as_of) AS s, max(as_of) AS e FROM history_points GROUP BY portfolio_code),
m AS (SELECT portfolio_code, unnest(generate_series(CAST(date_trunc('month', s) AS TIMESTAMP),
        CAST(date_trunc('month', e) AS TIMESTAMP), INTERVAL 1 MONTH)) AS d FROM span)
SELECT portfolio_code, CAST(last_day(d) AS DATE) AS month_end FROM m
