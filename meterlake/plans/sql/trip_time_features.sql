SELECT pickup_datetime, dropoff_datetime, trip_duration_minutes, pickup_hour, pickup_day_of_week,
    pickup_datetime::DATE AS pickup_date
FROM silver
