WITH live AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, project, max(stars) AS live_stars
  FROM star_snapshots GROUP BY ALL
), hist AS (SELECT day, project, max(stars) AS history_stars FROM star_history GROUP BY ALL)
SELECT hist.day, hist.project, CAST(history_stars AS BIGINT) AS history_stars,
       CAST(live_stars AS BIGINT) AS live_stars,
       CASE WHEN history_stars IS NULL AND live_stars IS NULL THEN NULL
            WHEN live_stars IS NULL OR history_stars > live_stars THEN 'history'
            WHEN history_stars IS NULL OR live_stars > history_stars THEN 'live'
            ELSE 'tie' END AS winner
FROM hist JOIN live ON hist.day IS NOT DISTINCT FROM live.day
                   AND hist.project IS NOT DISTINCT FROM live.project
