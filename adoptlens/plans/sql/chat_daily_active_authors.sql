SELECT CAST(timezone('UTC', message_time) AS DATE) AS day, domain,
       CAST(count(DISTINCT username) AS BIGINT) AS active_authors
FROM chat_messages
WHERE username IS NOT NULL AND username NOT IN ('github', 'github2')
GROUP BY ALL
