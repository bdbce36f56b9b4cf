WITH tracked AS ({tracked}),
signals AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, 'downloads' AS signal, 1 AS amount FROM tracked
  UNION ALL SELECT day, 'pulls', total_pulls FROM ({dockerhub_daily_summary})
  UNION ALL SELECT day, 'stars', stars FROM ({github_daily_summary})
  UNION ALL SELECT day, 'messages', messages FROM ({slack_daily_summary})
)
SELECT day,
       CAST(sum(amount) FILTER (signal = 'downloads' AND day IS NOT NULL) AS BIGINT) AS pypi_downloads,
       CAST(sum(amount) FILTER (signal = 'pulls' AND day IS NOT NULL) AS BIGINT) AS dockerhub_pulls,
       CAST(sum(amount) FILTER (signal = 'stars') AS BIGINT) AS github_stars,
       CAST(sum(amount) FILTER (signal = 'messages' AND day IS NOT NULL) AS BIGINT) AS slack_messages
FROM signals
GROUP BY day
HAVING bool_or(signal = 'stars')
