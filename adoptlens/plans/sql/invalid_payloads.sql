WITH p AS (
  SELECT 'pull' AS source, response_id, run_id, fetched_at, image AS entity, body,
         'pull_count' AS field FROM pull_payloads
  UNION ALL
  SELECT 'star', response_id, run_id, fetched_at, project, body, 'watchers' FROM star_payloads
), v AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body)
                      AND json_type(body) = 'OBJECT'
                      AND json_type(body, '$.' || field) IN ('BIGINT', 'UBIGINT')
                      AND TRY_CAST(json_extract(body, '$.' || field)::VARCHAR AS BIGINT) IS NOT NULL
                 THEN true ELSE false END AS valid
  FROM p
)
SELECT source, response_id, run_id, fetched_at, entity FROM v WHERE NOT valid
