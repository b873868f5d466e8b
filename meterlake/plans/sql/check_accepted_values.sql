SELECT 'stg_trips_by_payment' AS model, 'payment_type' AS column_name, payment_type AS value, count(*) AS occurrences
FROM stg_trips_by_payment
WHERE payment_type IS NOT NULL AND payment_type NOT IN ('Credit Card', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided')
GROUP BY payment_type
UNION ALL
SELECT 'stg_vendor_summary', 'vendor_name', vendor_name, count(*)
FROM stg_vendor_summary
WHERE vendor_name IS NOT NULL AND vendor_name NOT IN ('Creative Mobile Technologies', 'VeriFone')
GROUP BY vendor_name
UNION ALL
SELECT 'peak_hours', 'time_period', time_period, count(*)
FROM peak_hours
WHERE time_period IS NOT NULL AND time_period NOT IN ('Morning Rush', 'Lunch', 'Evening Rush', 'Late Night', 'Off Peak')
GROUP BY time_period
