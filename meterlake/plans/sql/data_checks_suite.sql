SELECT model, column_name, test, failures, failures = 0 AS passed FROM (
    SELECT model, column_name, 'not_null' AS test, failures FROM (
        SELECT 'stg_daily_summary' AS model, 'pickup_date' AS column_name, count(*) FILTER (WHERE pickup_date IS NULL) AS failures FROM stg_daily_summary
        UNION ALL SELECT 'stg_daily_summary', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM stg_daily_summary
        UNION ALL SELECT 'stg_daily_summary', 'total_revenue', count(*) FILTER (WHERE total_revenue IS NULL) FROM stg_daily_summary
        UNION ALL SELECT 'stg_daily_summary', 'avg_fare', count(*) FILTER (WHERE avg_fare IS NULL) FROM stg_daily_summary
        UNION ALL SELECT 'stg_trips_by_hour', 'pickup_hour', count(*) FILTER (WHERE pickup_hour IS NULL) FROM stg_trips_by_hour
        UNION ALL SELECT 'stg_trips_by_hour', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM stg_trips_by_hour
        UNION ALL SELECT 'stg_trips_by_payment', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM stg_trips_by_payment
        UNION ALL SELECT 'stg_vendor_summary', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM stg_vendor_summary
        UNION ALL SELECT 'peak_hours', 'pickup_hour', count(*) FILTER (WHERE pickup_hour IS NULL) FROM peak_hours
        UNION ALL SELECT 'peak_hours', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM peak_hours
        UNION ALL SELECT 'revenue_by_payment', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL) FROM revenue_by_payment
        UNION ALL SELECT 'revenue_by_payment', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM revenue_by_payment
        UNION ALL SELECT 'vendor_comparison', 'vendor_name', count(*) FILTER (WHERE vendor_name IS NULL) FROM vendor_comparison
        UNION ALL SELECT 'vendor_comparison', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM vendor_comparison
        UNION ALL SELECT 'weekly_trends', 'pickup_date', count(*) FILTER (WHERE pickup_date IS NULL) FROM weekly_trends
        UNION ALL SELECT 'weekly_trends', 'total_trips', count(*) FILTER (WHERE total_trips IS NULL) FROM weekly_trends
    )
    UNION ALL
    SELECT model, column_name, 'unique', failures FROM (
        SELECT 'stg_daily_summary' AS model, 'pickup_date' AS column_name, (SELECT count(*) FROM (SELECT pickup_date FROM stg_daily_summary WHERE pickup_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
        UNION ALL SELECT 'stg_trips_by_hour', 'pickup_hour', (SELECT count(*) FROM (SELECT pickup_hour FROM stg_trips_by_hour WHERE pickup_hour IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
        UNION ALL SELECT 'peak_hours', 'pickup_hour', (SELECT count(*) FROM (SELECT pickup_hour FROM peak_hours WHERE pickup_hour IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
        UNION ALL SELECT 'revenue_by_payment', 'payment_type', (SELECT count(*) FROM (SELECT payment_type FROM revenue_by_payment WHERE payment_type IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
        UNION ALL SELECT 'vendor_comparison', 'vendor_name', (SELECT count(*) FROM (SELECT vendor_name FROM vendor_comparison WHERE vendor_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
        UNION ALL SELECT 'weekly_trends', 'pickup_date', (SELECT count(*) FROM (SELECT pickup_date FROM weekly_trends WHERE pickup_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    )
    UNION ALL
    SELECT 'stg_trips_by_payment', 'payment_type', 'accepted_values', count(DISTINCT payment_type)
    FROM stg_trips_by_payment WHERE payment_type NOT IN ('Credit Card', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided')
    UNION ALL
    SELECT 'stg_vendor_summary', 'vendor_name', 'accepted_values', count(DISTINCT vendor_name)
    FROM stg_vendor_summary WHERE vendor_name NOT IN ('Creative Mobile Technologies', 'VeriFone')
    UNION ALL
    SELECT 'peak_hours', 'time_period', 'accepted_values', count(DISTINCT time_period)
    FROM peak_hours WHERE time_period NOT IN ('Morning Rush', 'Lunch', 'Evening Rush', 'Late Night', 'Off Peak')
)
