SELECT _source_file, count(*) AS rows_in,
    count(*) FILTER (WHERE NOT (bad_fare OR bad_distance OR bad_passengers OR outside_month)) AS rows_out,
    count(*) FILTER (WHERE bad_fare OR bad_distance OR bad_passengers OR outside_month) AS rows_dropped
FROM flagged
GROUP BY _source_file
