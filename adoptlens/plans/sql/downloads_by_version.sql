WITH d AS ({tracked})
SELECT project, version, CAST(count(*) AS BIGINT) AS downloads,
       min(CAST(timezone('UTC', "timestamp") AS DATE)) AS first_day,
       max(CAST(timezone('UTC', "timestamp") AS DATE)) AS last_day
FROM d GROUP BY ALL
