WITH kept AS (
  SELECT domain, message_time, username FROM chat_messages
  WHERE message_time IS NOT NULL AND username NOT IN ('github', 'github2')
), gaps AS (
  SELECT *, epoch_us(message_time) - lag(epoch_us(message_time)) OVER (PARTITION BY domain ORDER BY message_time) AS gap FROM kept
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap > 3600000000)
            OVER (PARTITION BY domain ORDER BY message_time RANGE UNBOUNDED PRECEDING) AS conversation
  FROM gaps
)
SELECT domain, min(message_time) AS started_at, max(message_time) AS ended_at, count(*) AS messages,
       count(DISTINCT username) AS authors
FROM numbered GROUP BY domain, conversation
