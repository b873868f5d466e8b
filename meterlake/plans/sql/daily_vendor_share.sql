SELECT pickup_date, vendor_name, total_trips,
    sign(10000 * total_trips) * ((2 * abs(10000 * total_trips) + sum(total_trips) OVER (PARTITION BY pickup_date))
        // (2 * sum(total_trips) OVER (PARTITION BY pickup_date))) / 1e2 AS share_of_day_pct
FROM (
    SELECT pickup_datetime::DATE AS pickup_date, vendor_name, count(*) AS total_trips
    FROM silver GROUP BY 1, 2
)
