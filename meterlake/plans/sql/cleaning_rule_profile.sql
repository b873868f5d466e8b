SELECT _source_file,
    count(*) FILTER (WHERE fare_amount <= 0) AS fare_at_most_0,
    count(*) FILTER (WHERE fare_amount > 500 AND NOT isnan(fare_amount)) AS fare_over_500,
    count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS fare_missing,
    count(*) FILTER (WHERE trip_distance <= 0) AS distance_at_most_0,
    count(*) FILTER (WHERE trip_distance > 100 AND NOT isnan(trip_distance)) AS distance_over_100,
    count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance)) AS distance_missing,
    count(*) FILTER (WHERE bad_passengers) AS passengers_0_or_null,
    count(*) FILTER (WHERE outside_month) AS outside_month,
    count(*) FILTER (WHERE NOT (bad_fare OR bad_distance OR bad_passengers OR outside_month)) AS kept,
    count(*) FILTER (WHERE NOT (bad_fare OR bad_distance OR bad_passengers OR outside_month)
        AND coalesce(VendorID NOT IN (1, 2), true)) AS unknown_vendor,
    count(*) FILTER (WHERE NOT (bad_fare OR bad_distance OR bad_passengers OR outside_month)
        AND tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration
FROM flagged
GROUP BY _source_file
