SELECT vendor_name, pickup_datetime, dropoff_datetime, pickup_hour, pickup_day_of_week, passenger_count,
    trip_distance, trip_duration_minutes, pickup_location_id, dropoff_location_id, ratecode_id,
    store_and_fwd_flag, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee, total_amount, payment_type, _source_file,
    NULL::TIMESTAMP AS _ingested_at, NULL::TIMESTAMP AS _transformed_at
FROM silver
WHERE regexp_extract(_source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) BETWEEN '2024-01' AND '2024-10'
