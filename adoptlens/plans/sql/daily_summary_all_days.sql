WITH tracked AS ({tracked}),
pulls_daily AS ({dockerhub_daily_summary}),
stars_daily AS ({github_daily_summary}),
messages_daily AS ({slack_daily_summary}),
dl AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, CAST(count(*) AS BIGINT) AS v
       FROM tracked GROUP BY 1),
pu AS (SELECT day, CAST(sum(total_pulls) AS BIGINT) AS v FROM pulls_daily GROUP BY day),
st AS (SELECT day, CAST(sum(stars) AS BIGINT) AS v FROM stars_daily GROUP BY day),
ms AS (SELECT day, CAST(sum(messages) AS BIGINT) AS v FROM messages_daily GROUP BY day),
days AS (SELECT day FROM dl UNION SELECT day FROM pu UNION SELECT day FROM st
         UNION SELECT day FROM ms)
SELECT days.day, dl.v AS pypi_downloads, pu.v AS dockerhub_pulls, st.v AS github_stars,
       ms.v AS slack_messages
FROM days LEFT JOIN dl ON days.day = dl.day LEFT JOIN pu ON days.day = pu.day
LEFT JOIN st ON days.day = st.day LEFT JOIN ms ON days.day = ms.day
WHERE days.day IS NOT NULL
