, entries AS (
    SELECT path, split_part(path, '/', 1) AS run_folder, arg_max(byte_size, (modified_at, entry_id)) AS byte_size,
        max(modified_at) AS modified_at
    FROM (SELECT * REPLACE (coalesce(byte_size, 0) AS byte_size) FROM shared_files)
    WHERE contains(path, '/') GROUP BY path
)
SELECT run_folder, count(*) FILTER (NOT ends_with(path, '/')) AS files,
    coalesce(sum(byte_size) FILTER (NOT ends_with(path, '/')), 0)::BIGINT AS total_bytes, max(modified_at) AS last_modified,
    greatest(0, (epoch_us(TIMESTAMP '2025-04-01') - epoch_us(max(modified_at))) // 86400000000) AS age_days
FROM entries GROUP BY run_folder HAVING NOT bool_or(path = run_folder || '/_running')
