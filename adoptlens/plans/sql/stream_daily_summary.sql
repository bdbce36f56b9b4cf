WITH tracked AS ({tracked}),
downloads_daily AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS num_downloads
  FROM tracked GROUP BY ALL
), pulls_daily AS ({dockerhub_daily_summary}),
stars_daily AS ({github_daily_summary}),
messages_daily AS ({slack_daily_summary}),
dl AS (SELECT day, CAST(sum(num_downloads) AS BIGINT) AS v FROM downloads_daily GROUP BY day),
pu AS (SELECT day, CAST(sum(total_pulls) AS BIGINT) AS v FROM pulls_daily GROUP BY day),
st AS (SELECT day, CAST(sum(stars) AS BIGINT) AS v FROM stars_daily GROUP BY day),
ms AS (SELECT day, CAST(sum(messages) AS BIGINT) AS v FROM messages_daily GROUP BY day)
SELECT st.day, dl.v AS pypi_downloads, pu.v AS dockerhub_pulls, st.v AS github_stars,
       ms.v AS slack_messages
FROM st LEFT JOIN dl ON st.day = dl.day LEFT JOIN pu ON st.day = pu.day
LEFT JOIN ms ON st.day = ms.day
