WITH d AS ({tracked})
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, project, country_code,
       CAST(count(*) AS BIGINT) AS downloads
FROM d GROUP BY ALL
