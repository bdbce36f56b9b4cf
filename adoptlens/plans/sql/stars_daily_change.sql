WITH stars_daily AS ({github_daily_summary}),
k AS (SELECT * FROM stars_daily WHERE stars IS NOT NULL AND day IS NOT NULL),
p AS (SELECT day, project, stars,
             lag(stars) OVER (PARTITION BY project ORDER BY day) AS pv,
             lag(day) OVER (PARTITION BY project ORDER BY day) AS pd
      FROM k)
SELECT day, project, stars, CAST(stars - pv AS BIGINT) AS change,
       CAST(day - pd AS INTEGER) AS days_since
FROM p
