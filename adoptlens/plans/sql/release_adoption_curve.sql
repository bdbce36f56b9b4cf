WITH d AS (
  SELECT project, version, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS downloads
  FROM ({tracked}) WHERE version IS NOT NULL GROUP BY ALL
)
SELECT project, version, day,
       CAST(day - min(day) OVER (PARTITION BY project, version) AS INTEGER) AS age_days,
       CAST(downloads AS BIGINT) AS downloads,
       CAST(sum(downloads) OVER (PARTITION BY project, version ORDER BY day) AS BIGINT)
         AS cumulative_downloads
FROM d
