SELECT 'bronze' AS layer, _source_file, count(*) AS rows, 1::BIGINT AS ingest_stamps,
    NULL::BIGINT AS transform_stamps, NULL::BOOLEAN AS ingest_matches_bronze
FROM bronze GROUP BY _source_file
UNION ALL
SELECT 'silver', _source_file, count(*), 1, 1, true
FROM silver GROUP BY _source_file
