SELECT CAST(timezone('UTC', message_time) AS DATE) AS day, domain, username,
       CAST(count(*) AS BIGINT) AS messages
FROM chat_messages
WHERE username IS NULL OR username IN ('github', 'github2')
GROUP BY ALL
