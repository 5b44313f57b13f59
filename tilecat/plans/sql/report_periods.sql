WITH d AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS fetch_date FROM access_reports)
SELECT fetch_date,
       CAST(isoyear(fetch_date) AS VARCHAR) || lpad(CAST(week(fetch_date) AS VARCHAR), 2, '0') AS week_key,
       strftime(fetch_date, '%Y%m') AS month_key,
       'stats/week/' || CAST(isoyear(fetch_date) AS VARCHAR) || lpad(CAST(week(fetch_date) AS VARCHAR), 2, '0') || '.json' AS week_path,
       'stats/month/' || strftime(fetch_date, '%Y%m') || '.json' AS month_path
FROM d
