SELECT arrived_at, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS day, file.project AS project
FROM download_arrivals
WHERE file.project IN ('vellumtrace-python', 'vellumtrace-airflow')
  AND "timestamp" > TIMESTAMPTZ '2019-02-07 00:00:00+00'
