WITH n AS (
  SELECT file.project AS project, "timestamp",
         regexp_replace(lower(file.project), '[-_.]+', '-', 'g') AS norm
  FROM download_log
  WHERE file.project IS NOT NULL
    AND file.project NOT IN ('vellumtrace-python', 'vellumtrace-airflow')
)
SELECT project, norm AS tracked_as, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE "timestamp" > TIMESTAMPTZ '2019-02-07 00:00:00+00') AS BIGINT)
         AS after_floor
FROM n WHERE norm IN ('vellumtrace-python', 'vellumtrace-airflow')
GROUP BY ALL
