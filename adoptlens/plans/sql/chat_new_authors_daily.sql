WITH f AS (
  SELECT domain, username, min(CAST(timezone('UTC', message_time) AS DATE)) AS day
  FROM chat_messages
  WHERE username IS NOT NULL AND username NOT IN ('github', 'github2')
  GROUP BY ALL
)
SELECT day, domain, CAST(count(*) AS BIGINT) AS new_authors FROM f GROUP BY ALL
