-- Shared layers for the reference SQL (DuckDB): manifest decisions, bronze, the
-- cleaning rules, silver and the four gold tables. Money is handled in whole
-- cents: c(x) = round(x * 100)::BIGINT, and a mean of cents is rounded half away
-- from zero with integer arithmetic, sign(n) * ((2|n| + k) // (2k)).
WITH std AS (
    SELECT [
        'VendorID int', 'tpep_pickup_datetime timestamp_ntz', 'tpep_dropoff_datetime timestamp_ntz',
        'passenger_count bigint', 'trip_distance double', 'RatecodeID bigint',
        'store_and_fwd_flag string', 'PULocationID int', 'DOLocationID int', 'payment_type bigint',
        'fare_amount double', 'extra double', 'mta_tax double', 'tip_amount double',
        'tolls_amount double', 'improvement_surcharge double', 'total_amount double',
        'congestion_surcharge double', 'Airport_fee double'
    ] AS cols
),
checked AS (
    SELECT l.*,
        list_sort(list_distinct(list_filter(coalesce(l.file_columns, []), lambda x: NOT list_contains(std.cols, x)))) AS extra_columns,
        list_sort(list_distinct(list_filter(std.cols, lambda x: NOT list_contains(coalesce(l.file_columns, []), x)))) AS missing_columns
    FROM landing_files l, std
),
conformed AS (
    SELECT *, (len(extra_columns) = 0 AND len(missing_columns) = 0) AS conforms FROM checked
),
decisions AS (
    SELECT *,
        CASE
            WHEN NOT conforms THEN 'rejected_schema'
            WHEN coalesce(max(CASE WHEN conforms THEN 1 ELSE 0 END) OVER (
                PARTITION BY file_name ORDER BY arrived_at, arrival_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 THEN 'duplicate_name'
            ELSE 'accepted'
        END AS decision
    FROM conformed
),
accepted AS (
    SELECT arrival_id, file_name, arrived_at FROM decisions WHERE decision = 'accepted'
),
bronze AS (
    SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count,
        t.trip_distance, t.RatecodeID, t.store_and_fwd_flag, t.PULocationID, t.DOLocationID,
        t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
        t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.Airport_fee,
        a.file_name AS _source_file
    FROM taxi_trips t JOIN accepted a USING (arrival_id)
),
flagged AS (
    SELECT b.*,
        NOT coalesce(fare_amount > 0 AND fare_amount <= 500, false) AS bad_fare,
        NOT coalesce(trip_distance > 0 AND trip_distance <= 100, false) AS bad_distance,
        NOT coalesce(passenger_count > 0, false) AS bad_passengers,
        NOT coalesce(
            tpep_pickup_datetime >= strptime(regexp_extract(_source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01', '%Y-%m-%d')
            AND tpep_pickup_datetime < strptime(regexp_extract(_source_file, '([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH,
            false) AS outside_month
    FROM bronze b
),
valid AS (
    SELECT * EXCLUDE (bad_fare, bad_distance, bad_passengers, outside_month)
    FROM flagged WHERE NOT (bad_fare OR bad_distance OR bad_passengers OR outside_month)
),
silver AS (
    SELECT
        CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone' ELSE 'Unknown' END AS vendor_name,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        hour(tpep_pickup_datetime)::BIGINT AS pickup_hour,
        (isodow(tpep_pickup_datetime) - 1)::BIGINT AS pickup_day_of_week,
        passenger_count,
        trip_distance,
        round_even((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0, 2) AS trip_duration_minutes,
        PULocationID AS pickup_location_id,
        DOLocationID AS dropoff_location_id,
        RatecodeID AS ratecode_id,
        store_and_fwd_flag, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, congestion_surcharge, Airport_fee AS airport_fee, total_amount,
        CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided' ELSE 'Unknown' END AS payment_type,
        _source_file
    FROM valid
),
cents AS (
    SELECT *,
        round(fare_amount * 100)::BIGINT AS c_fare,
        round(trip_distance * 100)::BIGINT AS c_distance,
        round(total_amount * 100)::BIGINT AS c_total,
        round(tip_amount * 100)::BIGINT AS c_tip,
        round(trip_duration_minutes * 100)::BIGINT AS c_duration
    FROM silver
),
gold_trips_by_hour AS (
    SELECT pickup_hour, count(*) AS total_trips,
        sign(sum(c_fare)) * ((2 * abs(sum(c_fare)) + count(c_fare)) // (2 * count(c_fare))) / 1e2 AS avg_fare,
        sign(sum(c_distance)) * ((2 * abs(sum(c_distance)) + count(c_distance)) // (2 * count(c_distance))) / 1e2 AS avg_trip_distance
    FROM cents GROUP BY pickup_hour
),
gold_trips_by_payment AS (
    SELECT payment_type, count(*) AS total_trips,
        sum(c_total) / 1e2 AS total_revenue,
        sign(sum(c_tip)) * ((2 * abs(sum(c_tip)) + count(c_tip)) // (2 * count(c_tip))) / 1e2 AS avg_tip
    FROM cents GROUP BY payment_type
),
gold_vendor_summary AS (
    SELECT vendor_name, count(*) AS total_trips,
        sign(sum(c_fare)) * ((2 * abs(sum(c_fare)) + count(c_fare)) // (2 * count(c_fare))) / 1e2 AS avg_fare,
        sign(sum(c_distance)) * ((2 * abs(sum(c_distance)) + count(c_distance)) // (2 * count(c_distance))) / 1e2 AS avg_distance,
        sign(sum(c_duration)) * ((2 * abs(sum(c_duration)) + count(c_duration)) // (2 * count(c_duration))) / 1e2 AS avg_duration_minutes
    FROM cents GROUP BY vendor_name
),
gold_daily_summary AS (
    SELECT pickup_datetime::DATE AS pickup_date, count(*) AS total_trips,
        sum(c_total) / 1e2 AS total_revenue,
        sign(sum(c_fare)) * ((2 * abs(sum(c_fare)) + count(c_fare)) // (2 * count(c_fare))) / 1e2 AS avg_fare,
        sign(sum(c_distance)) * ((2 * abs(sum(c_distance)) + count(c_distance)) // (2 * count(c_distance))) / 1e2 AS avg_trip_distance
    FROM cents GROUP BY pickup_datetime::DATE
),
stg_trips_by_hour AS (
    SELECT pickup_hour, total_trips, avg_fare, avg_trip_distance FROM gold_trips_by_hour WHERE pickup_hour BETWEEN 0 AND 23
),
stg_trips_by_payment AS (
    SELECT payment_type, total_trips, total_revenue, avg_tip FROM gold_trips_by_payment WHERE payment_type IS NOT NULL
),
stg_vendor_summary AS (
    SELECT vendor_name, total_trips, avg_fare, avg_distance, avg_duration_minutes FROM gold_vendor_summary WHERE vendor_name IS NOT NULL
),
stg_daily_summary AS (
    SELECT pickup_date, total_trips, total_revenue, avg_fare, avg_trip_distance FROM gold_daily_summary
    WHERE pickup_date BETWEEN DATE '2024-01-01' AND DATE '2024-10-31'
),
peak_hours AS (
    SELECT pickup_hour, total_trips, avg_fare, avg_trip_distance,
        sign(10000 * total_trips) * ((2 * abs(10000 * total_trips) + sum(total_trips) OVER ()) // (2 * sum(total_trips) OVER ())) / 1e2 AS pct_of_daily_trips,
        CASE WHEN pickup_hour BETWEEN 7 AND 9 THEN 'Morning Rush' WHEN pickup_hour BETWEEN 11 AND 14 THEN 'Lunch'
             WHEN pickup_hour BETWEEN 17 AND 19 THEN 'Evening Rush' WHEN pickup_hour BETWEEN 20 AND 23 THEN 'Late Night'
             ELSE 'Off Peak' END AS time_period
    FROM stg_trips_by_hour
),
revenue_by_payment AS (
    SELECT payment_type, total_trips, total_revenue, avg_tip,
        CASE WHEN sum(round(total_revenue * 100)::BIGINT) OVER () = 0 THEN NULL ELSE
            sign(10000 * round(total_revenue * 100)::BIGINT) * sign(sum(round(total_revenue * 100)::BIGINT) OVER ())
            * ((2 * abs(10000 * round(total_revenue * 100)::BIGINT) + abs(sum(round(total_revenue * 100)::BIGINT) OVER ()))
               // (2 * abs(sum(round(total_revenue * 100)::BIGINT) OVER ()))) / 1e2 END AS pct_of_total_revenue,
        sign(10000 * total_trips) * ((2 * abs(10000 * total_trips) + sum(total_trips) OVER ()) // (2 * sum(total_trips) OVER ())) / 1e2 AS pct_of_total_trips
    FROM stg_trips_by_payment
),
vendor_comparison AS (
    SELECT vendor_name, total_trips, avg_fare, avg_distance, avg_duration_minutes,
        CASE WHEN coalesce(round(avg_distance * 100)::BIGINT, 0) = 0 THEN NULL ELSE
            sign(100 * round(avg_fare * 100)::BIGINT) * sign(round(avg_distance * 100)::BIGINT)
            * ((2 * abs(100 * round(avg_fare * 100)::BIGINT) + abs(round(avg_distance * 100)::BIGINT))
               // (2 * abs(round(avg_distance * 100)::BIGINT))) / 1e2 END AS fare_per_mile,
        sign(10000 * total_trips) * ((2 * abs(10000 * total_trips) + sum(total_trips) OVER ()) // (2 * sum(total_trips) OVER ())) / 1e2 AS market_share_pct
    FROM stg_vendor_summary
),
weekly_trends AS (
    SELECT pickup_date, total_trips, total_revenue, avg_fare, avg_trip_distance,
        total_trips - lag(total_trips) OVER (ORDER BY pickup_date) AS trips_vs_prev_day,
        (round(total_revenue * 100)::BIGINT - lag(round(total_revenue * 100)::BIGINT) OVER (ORDER BY pickup_date)) / 1e2 AS revenue_vs_prev_day
    FROM stg_daily_summary
)
