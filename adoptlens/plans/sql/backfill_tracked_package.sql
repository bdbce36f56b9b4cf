WITH rows AS (
  SELECT "timestamp", country_code, url, file.project AS project, file.version AS version, file."type" AS "type"
  FROM download_log WHERE "timestamp" > TIMESTAMPTZ '2019-02-07 00:00:00+00' AND file.project IS NOT NULL
), busiest AS (
  SELECT project FROM rows WHERE project NOT IN ('vellumtrace-python', 'vellumtrace-airflow')
  GROUP BY project ORDER BY count(*) DESC, project LIMIT 1
)
SELECT * FROM rows
WHERE project IN ('vellumtrace-python', 'vellumtrace-airflow') OR project IN (FROM busiest)
