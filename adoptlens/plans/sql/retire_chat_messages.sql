SELECT day, domain, messages FROM chat_history
UNION ALL
(SELECT CAST(timezone('UTC', message_time) AS DATE) AS day, domain, CAST(count(*) AS BIGINT) AS messages
 FROM chat_messages
 WHERE message_time < TIMESTAMPTZ '2021-01-01 00:00:00+00'
   AND username IS NOT NULL AND username NOT IN ('github', 'github2')
 GROUP BY ALL)
