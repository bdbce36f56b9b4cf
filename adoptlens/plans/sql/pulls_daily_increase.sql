WITH pulls_daily AS ({dockerhub_daily_summary}),
k AS (SELECT * FROM pulls_daily WHERE total_pulls IS NOT NULL AND day IS NOT NULL),
p AS (SELECT day, image, total_pulls,
             lag(total_pulls) OVER (PARTITION BY image ORDER BY day) AS pv,
             lag(day) OVER (PARTITION BY image ORDER BY day) AS pd
      FROM k)
SELECT day, image, total_pulls, CAST(total_pulls - pv AS BIGINT) AS increase,
       CAST(day - pd AS INTEGER) AS days_since
FROM p
