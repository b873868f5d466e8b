SELECT pickup_day_of_week, pickup_hour, count(*) AS total_trips,
    sign(sum(c_fare)) * ((2 * abs(sum(c_fare)) + count(c_fare)) // (2 * count(c_fare))) / 1e2 AS avg_fare
FROM cents GROUP BY pickup_day_of_week, pickup_hour
