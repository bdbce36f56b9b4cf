WITH k AS (SELECT * FROM pull_snapshots WHERE image IS NOT NULL AND pull_count IS NOT NULL),
t AS (SELECT image, max("timestamp") AS ts FROM k GROUP BY image)
SELECT t.image, t.ts AS "timestamp", max(k.pull_count) AS pull_count
FROM t JOIN k ON k.image = t.image AND k."timestamp" = t.ts
GROUP BY t.image, t.ts
