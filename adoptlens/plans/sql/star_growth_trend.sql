WITH stars_daily AS ({github_daily_summary}),
p AS (SELECT project, CAST(date_diff('day', DATE '1970-01-01', day) AS DOUBLE) AS x,
             CAST(stars AS DOUBLE) AS y
      FROM stars_daily WHERE day IS NOT NULL AND stars IS NOT NULL)
SELECT project, CAST(count(*) AS BIGINT) AS n_days, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM p GROUP BY project HAVING count(DISTINCT x) >= 2
