SELECT 'trips_by_hour' AS table_name, count(*) AS row_count, sum(total_trips) AS total_trips FROM gold_trips_by_hour
UNION ALL SELECT 'trips_by_payment', count(*), sum(total_trips) FROM gold_trips_by_payment
UNION ALL SELECT 'vendor_summary', count(*), sum(total_trips) FROM gold_vendor_summary
UNION ALL SELECT 'daily_summary', count(*), sum(total_trips) FROM gold_daily_summary
