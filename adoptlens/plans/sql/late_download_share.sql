SELECT day, project, count(*) AS downloads,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us("timestamp") > 86400000000) AS late_downloads,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us("timestamp") > 86400000000) / count(*) AS late_share,
       max(arrived_at) AS last_arrived_at
FROM ({tracked_arrivals})
GROUP BY day, project
