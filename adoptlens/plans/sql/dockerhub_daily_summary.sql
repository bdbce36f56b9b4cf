SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, image,
       CAST(max(pull_count) AS BIGINT) AS total_pulls
FROM pull_snapshots GROUP BY ALL
