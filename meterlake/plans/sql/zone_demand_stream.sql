, newest AS (
    SELECT f.load_id, f.file_name, max(s.pickup_datetime) AS newest
    FROM file_loads f JOIN silver s ON s._source_file = f.file_name GROUP BY 1, 2
),
reported AS (SELECT file_name, max(newest) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reported FROM newest),
windows AS (
    SELECT pickup_location_id, _source_file, unnest([slot, slot - INTERVAL 30 MINUTE]) AS window_start
    FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, pickup_datetime) AS slot FROM silver)
)
SELECT pickup_location_id, window_start, count(*) AS trips,
    count(*) FILTER (r.reported >= window_start + INTERVAL 1 HOUR) AS late_trips
FROM windows w JOIN reported r ON r.file_name = w._source_file GROUP BY 1, 2
