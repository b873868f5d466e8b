SELECT _source_file, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, fare_amount, total_amount,
    copies, NOT (bad_fare OR bad_distance OR bad_passengers OR outside_month) AS kept_in_silver
FROM (
    SELECT *, count(*) AS copies FROM flagged GROUP BY ALL HAVING count(*) >= 2
)
