WITH tracked AS ({tracked}),
pulls_daily AS ({dockerhub_daily_summary}),
stars_daily AS ({github_daily_summary}),
messages_daily AS ({slack_daily_summary}),
dl AS (SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
              CAST(count(*) AS BIGINT) AS v FROM tracked GROUP BY 1),
pud AS (SELECT day, sum(total_pulls) AS v FROM pulls_daily WHERE day IS NOT NULL GROUP BY day),
std AS (SELECT day, sum(stars) AS v FROM stars_daily WHERE day IS NOT NULL GROUP BY day),
pu AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(max(v) AS BIGINT) AS v
       FROM pud GROUP BY 1),
st AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(max(v) AS BIGINT) AS v
       FROM std GROUP BY 1),
ms AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(messages) AS BIGINT) AS v
       FROM messages_daily WHERE day IS NOT NULL GROUP BY 1),
months AS (SELECT month FROM dl UNION SELECT month FROM pu UNION SELECT month FROM st
           UNION SELECT month FROM ms)
SELECT months.month, dl.v AS pypi_downloads, pu.v AS dockerhub_pulls, st.v AS github_stars,
       ms.v AS slack_messages
FROM months LEFT JOIN dl ON months.month = dl.month LEFT JOIN pu ON months.month = pu.month
LEFT JOIN st ON months.month = st.month LEFT JOIN ms ON months.month = ms.month
WHERE months.month IS NOT NULL
