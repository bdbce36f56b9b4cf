WITH inc AS ({pulls_daily_increase}),
k AS (SELECT * FROM inc WHERE increase IS NOT NULL AND days_since > 0)
SELECT CAST(date_trunc('week', day) AS DATE) AS week, image,
       CAST(sum(increase) AS BIGINT) AS new_pulls,
       CAST(sum(days_since) AS BIGINT) AS days_covered,
       sum(increase) / sum(days_since) AS pulls_per_day
FROM k GROUP BY ALL
