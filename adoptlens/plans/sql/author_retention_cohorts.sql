WITH a AS (
  SELECT DISTINCT domain, username,
         CAST(date_trunc('month', timezone('UTC', message_time)) AS DATE) AS month
  FROM chat_messages
  WHERE username IS NOT NULL AND username NOT IN ('github', 'github2')
    AND message_time IS NOT NULL
), c AS (SELECT domain, username, min(month) AS cohort_month FROM a GROUP BY ALL),
s AS (SELECT domain, cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.domain, c.cohort_month, a.month, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active
FROM a JOIN c ON a.domain IS NOT DISTINCT FROM c.domain AND a.username = c.username
JOIN s ON s.domain IS NOT DISTINCT FROM c.domain AND s.cohort_month = c.cohort_month
GROUP BY c.domain, c.cohort_month, a.month, s.cohort_size
