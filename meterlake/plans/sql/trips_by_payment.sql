SELECT * FROM gold_trips_by_payment
