WITH e AS (SELECT DISTINCT * FROM object_events WHERE receive_count = 1),
l AS (SELECT CAST(date_trunc('month', sent_at) AS DATE) AS month,
             (epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 AS lag FROM e),
r AS (SELECT month, lag, row_number() OVER (PARTITION BY month ORDER BY lag) AS rn, count(*) OVER (PARTITION BY month) AS n
      FROM l)
SELECT month, max(n) AS messages,
       min(lag) FILTER (WHERE rn = greatest(ceil(0.5 * n - 1e-9), 1)) AS p50,
       min(lag) FILTER (WHERE rn = greatest(ceil(0.95 * n - 1e-9), 1)) AS p95,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag > 3600) AS late
FROM r GROUP BY month
