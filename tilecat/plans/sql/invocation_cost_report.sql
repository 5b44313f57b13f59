WITH t AS (SELECT invocation_id, function_name, memory_mb,
                  regexp_extract(decode(TRY(from_base64(log))), '(?m)^(REPORT[^\r\n]*)', 1) AS report
           FROM invocation_logs),
p AS (SELECT *, list_filter(string_split(report, chr(9)), lambda x: starts_with(x, 'Duration'))[1] AS dp,
                list_filter(string_split(report, chr(9)), lambda x: starts_with(x, 'Billed Duration'))[1] AS bp FROM t),
dur AS (SELECT invocation_id, function_name, memory_mb,
               TRY_CAST(nullif(regexp_extract(dp, '^Duration:\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS duration_ms,
               TRY_CAST(nullif(regexp_extract(bp, '^Billed Duration:\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS billed_ms
        FROM p),
g AS (SELECT memory_mb, count(*) AS invocations, avg(duration_ms) AS mean_ms FROM dur WHERE duration_ms IS NOT NULL
      GROUP BY memory_mb)
SELECT memory_mb, invocations, mean_ms, CAST(ceil(mean_ms / 100) AS BIGINT) AS units,
       CAST(CAST(ceil(mean_ms / 100) AS BIGINT) * CASE memory_mb
         WHEN 128 THEN 0.000000208 WHEN 256 THEN 0.000000417 WHEN 512 THEN 0.000000834 WHEN 1024 THEN 0.000001667
         WHEN 1536 THEN 0.000002501 WHEN 2048 THEN 0.000003334 WHEN 2560 THEN 0.000004168 WHEN 3008 THEN 0.000004897
       END * 1000000.0 AS DOUBLE) AS cost_per_million
FROM g
