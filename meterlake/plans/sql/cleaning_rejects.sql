SELECT _source_file, tpep_pickup_datetime, fare_amount, trip_distance, passenger_count,
    bad_fare, bad_distance, bad_passengers, outside_month
FROM flagged
WHERE bad_fare OR bad_distance OR bad_passengers OR outside_month
