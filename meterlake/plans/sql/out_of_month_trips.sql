SELECT _source_file, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips
FROM flagged
WHERE outside_month AND tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
