SELECT day, project, version, downloads,
       downloads / sum(downloads) OVER (PARTITION BY day, project) AS share
FROM (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, project, version, count(*) AS downloads
  FROM ({tracked}) GROUP BY ALL
)
