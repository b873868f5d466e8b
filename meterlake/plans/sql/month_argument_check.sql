SELECT request_id, month_arg, valid,
    CASE WHEN valid THEN 'yellow_tripdata_' || month_arg || '.parquet' END AS file_name,
    CASE WHEN valid THEN strptime(month_arg || '-01', '%Y-%m-%d') END AS month_start,
    CASE WHEN valid THEN strptime(month_arg || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH END AS next_month_start
FROM (
    SELECT request_id, month_arg, coalesce(regexp_full_match(month_arg, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS valid
    FROM load_requests
)
