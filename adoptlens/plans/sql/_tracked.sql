SELECT "timestamp", country_code, url,
       file.project AS project, file.version AS version, file."type" AS "type"
FROM download_log
WHERE file.project IN ('vellumtrace-python', 'vellumtrace-airflow')
  AND "timestamp" > TIMESTAMPTZ '2019-02-07 00:00:00+00'
