WITH c AS (
  SELECT domain, username, count(*) AS messages FROM chat_messages
  WHERE username IS NOT NULL AND username NOT IN ('github', 'github2') AND domain IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY messages DESC,
                                username COLLATE "C" ASC) AS rank
  FROM c
)
SELECT domain, CAST(rank AS INTEGER) AS rank, username, CAST(messages AS BIGINT) AS messages
FROM r WHERE rank <= 10
