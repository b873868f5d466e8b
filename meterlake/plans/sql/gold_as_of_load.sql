SELECT pickup_datetime::DATE AS pickup_date, count(*) AS total_trips,
    sum(c_total) / 1e2 AS total_revenue,
    sign(sum(c_fare)) * ((2 * abs(sum(c_fare)) + count(c_fare)) // (2 * count(c_fare))) / 1e2 AS avg_fare,
    sign(sum(c_distance)) * ((2 * abs(sum(c_distance)) + count(c_distance)) // (2 * count(c_distance))) / 1e2 AS avg_trip_distance
FROM cents
WHERE _source_file IN (SELECT file_name FROM file_loads WHERE load_id <= 5)
GROUP BY pickup_datetime::DATE
