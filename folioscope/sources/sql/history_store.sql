-- The stored history reads back exactly the points written.
SELECT portfolio_code, history, as_of, series, value, written_at FROM history_points
