SELECT arrived_at, "timestamp", country_code, url, file,
       CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM download_arrivals
