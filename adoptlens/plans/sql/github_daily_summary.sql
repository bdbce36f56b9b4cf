SELECT day, project, CAST(max(stars) AS BIGINT) AS stars
FROM (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, project, stars FROM star_snapshots
  UNION ALL
  SELECT day, project, stars FROM star_history
) GROUP BY ALL
