WITH rows AS (
  SELECT arrived_at, "timestamp", country_code, url, file.project AS project, file.version AS version, file."type" AS "type"
  FROM download_arrivals
  WHERE file.project IN ('vellumtrace-python', 'vellumtrace-airflow')
    AND "timestamp" > TIMESTAMPTZ '2019-02-07 00:00:00+00'
), marks AS (
  SELECT arrived_at, max(max("timestamp")) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM rows GROUP BY arrived_at
)
SELECT "timestamp", country_code, url, project, version, "type"
FROM rows JOIN marks USING (arrived_at) WHERE mark IS NULL OR "timestamp" > mark
