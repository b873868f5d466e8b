SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(vendor_name) = 0 THEN 'vendor_name' END,
        CASE WHEN grouping(payment_type) = 0 THEN 'payment_type' END) AS grouped_by,
    month, vendor_name, payment_type, count(*) AS total_trips, sum(c_total) / 1e2 AS total_revenue,
    sign(sum(c_fare)) * ((2 * abs(sum(c_fare)) + count(c_fare)) // (2 * count(c_fare))) / 1e2 AS avg_fare,
    sign(sum(c_tip)) * ((2 * abs(sum(c_tip)) + count(c_tip)) // (2 * count(c_tip))) / 1e2 AS avg_tip
FROM (SELECT *, regexp_extract(_source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) AS month FROM cents)
GROUP BY CUBE (month, vendor_name, payment_type)
