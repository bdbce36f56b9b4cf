SELECT "timestamp", country_code, url, file, CAST(count(*) AS BIGINT) AS copies
FROM download_log GROUP BY ALL HAVING count(*) > 1
