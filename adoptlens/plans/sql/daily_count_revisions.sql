SELECT a.arrived_at, a.day, a.project, count(*) AS added,
       (SELECT count(*) FROM ({tracked_arrivals}) b
        WHERE b.day = a.day AND b.project = a.project AND b.arrived_at <= a.arrived_at) AS downloads,
       EXISTS (SELECT 1 FROM ({tracked_arrivals}) b
               WHERE b.day = a.day AND b.project = a.project AND b.arrived_at < a.arrived_at) AS revised
FROM ({tracked_arrivals}) a
GROUP BY a.arrived_at, a.day, a.project
