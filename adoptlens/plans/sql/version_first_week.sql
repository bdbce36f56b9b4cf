WITH d AS (SELECT project, version, CAST(timezone('UTC', "timestamp") AS DATE) AS day
           FROM ({tracked}) WHERE version IS NOT NULL),
f AS (SELECT project, version, min(day) AS first_day FROM d GROUP BY ALL)
SELECT f.project, f.version, f.first_day,
       CAST(count(*) AS BIGINT) AS first_week_downloads
FROM d JOIN f ON d.project = f.project AND d.version = f.version
WHERE d.day <= f.first_day + INTERVAL 6 DAY
GROUP BY f.project, f.version, f.first_day
