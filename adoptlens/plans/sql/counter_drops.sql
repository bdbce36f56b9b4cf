WITH r AS (
  SELECT 'pulls' AS signal, image AS entity, "timestamp", max(pull_count) AS value
  FROM pull_snapshots
  WHERE image IS NOT NULL AND "timestamp" IS NOT NULL AND pull_count IS NOT NULL
  GROUP BY ALL
  UNION ALL
  SELECT 'stars', project, "timestamp", max(stars)
  FROM star_snapshots
  WHERE project IS NOT NULL AND "timestamp" IS NOT NULL AND stars IS NOT NULL
  GROUP BY ALL
), p AS (
  SELECT *, lag("timestamp") OVER w AS previous_timestamp, lag(value) OVER w AS previous_value
  FROM r WINDOW w AS (PARTITION BY signal, entity ORDER BY "timestamp")
)
SELECT signal, entity, "timestamp", CAST(value AS BIGINT) AS value, previous_timestamp,
       CAST(previous_value AS BIGINT) AS previous_value
FROM p WHERE value < previous_value
