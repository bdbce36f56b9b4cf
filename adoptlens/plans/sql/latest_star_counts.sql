WITH k AS (SELECT * FROM star_snapshots WHERE project IS NOT NULL AND stars IS NOT NULL),
t AS (SELECT project, max("timestamp") AS ts FROM k GROUP BY project)
SELECT t.project, t.ts AS "timestamp", max(k.stars) AS stars
FROM t JOIN k ON k.project = t.project AND k."timestamp" = t.ts
GROUP BY t.project, t.ts
