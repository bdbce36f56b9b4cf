SELECT CAST(date_trunc('week', timezone('UTC', message_time)) AS DATE) AS week, domain,
       CAST(count(DISTINCT username) AS BIGINT) AS active_authors
FROM chat_messages
WHERE username IS NOT NULL AND username NOT IN ('github', 'github2') AND message_time IS NOT NULL
GROUP BY ALL
