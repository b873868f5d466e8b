SELECT _source_file, 'vendor' AS code_kind, VendorID::BIGINT AS code, count(*) AS rows,
    count(*) FILTER (WHERE NOT (bad_fare OR bad_distance OR bad_passengers OR outside_month)) AS kept_rows
FROM flagged WHERE coalesce(VendorID NOT IN (1, 2), true)
GROUP BY ALL
UNION ALL
SELECT _source_file, 'payment', payment_type::BIGINT, count(*),
    count(*) FILTER (WHERE NOT (bad_fare OR bad_distance OR bad_passengers OR outside_month))
FROM flagged WHERE coalesce(payment_type NOT IN (1, 2, 3, 4, 5, 6), true)
GROUP BY ALL
