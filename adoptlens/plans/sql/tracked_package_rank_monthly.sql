WITH totals AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, file.project AS project, count(*) AS downloads
  FROM download_log
  WHERE file.project IS NOT NULL AND "timestamp" > TIMESTAMPTZ '2019-02-07 00:00:00+00'
  GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY month ORDER BY downloads DESC) AS rank, count(*) OVER (PARTITION BY month) AS packages
  FROM totals
)
SELECT month, project, downloads, rank, packages FROM ranked
WHERE project IN ('vellumtrace-python', 'vellumtrace-airflow')
