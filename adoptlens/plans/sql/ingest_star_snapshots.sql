WITH v AS (
  SELECT run_id, fetched_at, project,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.watchers') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(body, '$.watchers')::VARCHAR AS BIGINT) END AS v
  FROM star_payloads
), ok AS (SELECT run_id FROM v GROUP BY run_id HAVING count(*) = count(v))
SELECT fetched_at AS "timestamp", project, v AS stars
FROM v WHERE run_id IN (SELECT run_id FROM ok)
