SELECT pickup_location_id, total_trips, total_revenue, avg_fare, avg_trip_distance,
    sign(10000 * total_trips) * ((2 * abs(10000 * total_trips) + sum(total_trips) OVER ()) // (2 * sum(total_trips) OVER ())) / 1e2 AS pct_of_trips
FROM (
    SELECT pickup_location_id, count(*) AS total_trips, sum(c_total) / 1e2 AS total_revenue,
        sign(sum(c_fare)) * ((2 * abs(sum(c_fare)) + count(c_fare)) // (2 * count(c_fare))) / 1e2 AS avg_fare,
        sign(sum(c_distance)) * ((2 * abs(sum(c_distance)) + count(c_distance)) // (2 * count(c_distance))) / 1e2 AS avg_trip_distance
    FROM cents GROUP BY pickup_location_id
)
