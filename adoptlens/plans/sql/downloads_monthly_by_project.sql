WITH d AS ({tracked})
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, project,
       CAST(count(*) AS BIGINT) AS downloads
FROM d GROUP BY ALL
