WITH live AS (
  SELECT CAST(timezone('UTC', message_time) AS DATE) AS day, domain, count(*) AS live_messages
  FROM chat_messages
  WHERE username IS NOT NULL AND username NOT IN ('github', 'github2')
  GROUP BY ALL
), hist AS (SELECT day, domain, sum(messages) AS history_messages FROM chat_history GROUP BY ALL)
SELECT live.day, live.domain, CAST(live_messages AS BIGINT) AS live_messages,
       CAST(history_messages AS BIGINT) AS history_messages
FROM live JOIN hist ON live.day IS NOT DISTINCT FROM hist.day
                   AND live.domain IS NOT DISTINCT FROM hist.domain
