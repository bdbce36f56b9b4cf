WITH v AS (
  SELECT run_id, fetched_at, image,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.pull_count') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(body, '$.pull_count')::VARCHAR AS BIGINT) END AS v
  FROM pull_payloads
), ok AS (SELECT run_id FROM v GROUP BY run_id HAVING count(*) = count(v))
SELECT fetched_at AS "timestamp", image, v AS pull_count
FROM v WHERE run_id IN (SELECT run_id FROM ok)
