WITH d AS ({tracked})
SELECT max("timestamp") AS high_water, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE "timestamp" = (SELECT max("timestamp") FROM d)) AS BIGINT)
         AS at_mark
FROM d
