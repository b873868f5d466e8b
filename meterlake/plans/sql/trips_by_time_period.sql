SELECT time_period, total_trips, avg_fare,
    sign(10000 * total_trips) * ((2 * abs(10000 * total_trips) + sum(total_trips) OVER ()) // (2 * sum(total_trips) OVER ())) / 1e2 AS pct_of_trips
FROM (
    SELECT CASE WHEN pickup_hour BETWEEN 7 AND 9 THEN 'Morning Rush' WHEN pickup_hour BETWEEN 11 AND 14 THEN 'Lunch'
             WHEN pickup_hour BETWEEN 17 AND 19 THEN 'Evening Rush' WHEN pickup_hour BETWEEN 20 AND 23 THEN 'Late Night'
             ELSE 'Off Peak' END AS time_period,
        count(*) AS total_trips,
        sign(sum(c_fare)) * ((2 * abs(sum(c_fare)) + count(c_fare)) // (2 * count(c_fare))) / 1e2 AS avg_fare
    FROM cents GROUP BY 1
)
