WITH c AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, project,
         country_code, count(*) AS downloads
  FROM ({tracked}) GROUP BY ALL
)
SELECT month, project, country_code, CAST(downloads AS BIGINT) AS downloads,
       downloads / sum(downloads) OVER (PARTITION BY month, project) AS share
FROM c
