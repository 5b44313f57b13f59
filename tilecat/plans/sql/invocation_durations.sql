WITH t AS (SELECT invocation_id, function_name, memory_mb,
                  regexp_extract(decode(TRY(from_base64(log))), '(?m)^(REPORT[^\r\n]*)', 1) AS report
           FROM invocation_logs),
p AS (SELECT *, list_filter(string_split(report, chr(9)), lambda x: starts_with(x, 'Duration'))[1] AS dp,
                list_filter(string_split(report, chr(9)), lambda x: starts_with(x, 'Billed Duration'))[1] AS bp FROM t),
dur AS (SELECT invocation_id, function_name, memory_mb,
               TRY_CAST(nullif(regexp_extract(dp, '^Duration:\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS duration_ms,
               TRY_CAST(nullif(regexp_extract(bp, '^Billed Duration:\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS billed_ms
        FROM p)
SELECT * FROM dur
