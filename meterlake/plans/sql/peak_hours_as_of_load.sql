SELECT pickup_hour, total_trips, avg_fare, avg_trip_distance,
    sign(10000 * total_trips) * ((2 * abs(10000 * total_trips) + sum(total_trips) OVER ()) // (2 * sum(total_trips) OVER ())) / 1e2 AS pct_of_daily_trips,
    CASE WHEN pickup_hour BETWEEN 7 AND 9 THEN 'Morning Rush' WHEN pickup_hour BETWEEN 11 AND 14 THEN 'Lunch'
         WHEN pickup_hour BETWEEN 17 AND 19 THEN 'Evening Rush' WHEN pickup_hour BETWEEN 20 AND 23 THEN 'Late Night'
         ELSE 'Off Peak' END AS time_period
FROM (
    SELECT pickup_hour, count(*) AS total_trips,
        sign(sum(c_fare)) * ((2 * abs(sum(c_fare)) + count(c_fare)) // (2 * count(c_fare))) / 1e2 AS avg_fare,
        sign(sum(c_distance)) * ((2 * abs(sum(c_distance)) + count(c_distance)) // (2 * count(c_distance))) / 1e2 AS avg_trip_distance
    FROM cents
    WHERE _source_file IN (SELECT file_name FROM file_loads WHERE load_id <= 3)
    GROUP BY pickup_hour
) WHERE pickup_hour BETWEEN 0 AND 23
