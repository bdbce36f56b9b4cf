WITH d AS ({tracked})
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, project, version,
       CAST(count(*) AS BIGINT) AS num_downloads
FROM d GROUP BY ALL
