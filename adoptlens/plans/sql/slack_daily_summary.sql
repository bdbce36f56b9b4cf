SELECT CAST(timezone('UTC', message_time) AS DATE) AS day, domain,
       CAST(count(*) AS BIGINT) AS messages
FROM chat_messages
WHERE username IS NOT NULL AND username NOT IN ('github', 'github2')
GROUP BY ALL
UNION ALL
SELECT day, domain, messages FROM chat_history
