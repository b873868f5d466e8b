SELECT table_name, gold_trips, silver_rows, gold_trips = silver_rows AS matches FROM (
    SELECT 'trips_by_hour' AS table_name, (SELECT sum(total_trips) FROM gold_trips_by_hour) AS gold_trips
    UNION ALL SELECT 'trips_by_payment', (SELECT sum(total_trips) FROM gold_trips_by_payment)
    UNION ALL SELECT 'vendor_summary', (SELECT sum(total_trips) FROM gold_vendor_summary)
    UNION ALL SELECT 'daily_summary', (SELECT sum(total_trips) FROM gold_daily_summary)
), (SELECT count(*) AS silver_rows FROM silver)
