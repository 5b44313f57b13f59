WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_key, fetched_at, page_id) AS _rn
                    FROM access_reports) WHERE _rn = 1),
s AS (SELECT report_key, fetched_at, bool_and(http_status = 200) AS good FROM p GROUP BY 1, 2),
b AS (SELECT report_key, max(fetched_at) AS fetched_at FROM s WHERE good GROUP BY 1),
arch AS (SELECT p.report_key, p.period_kind, p.period, p.fetched_at, p.page_id, p.body
         FROM p JOIN b ON p.report_key = b.report_key AND p.fetched_at = b.fetched_at),
mo AS (SELECT DISTINCT regexp_extract(report_key, '([^/]*)\.json$', 1) AS month FROM arch WHERE period_kind = 'month'),
done AS (SELECT month, CAST(strptime(month, '%Y%m') AS DATE) AS month_start FROM mo WHERE month < (SELECT max(month) FROM mo))
SELECT month, month_start FROM done
