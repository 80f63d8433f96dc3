WITH polled AS (
    SELECT DISTINCT source_path, sha256(raw_bytes) AS seen_sha256 FROM alert_files
    WHERE NOT is_dir AND seen_at > (SELECT max(seen_at) FROM alert_files) - INTERVAL 5 MINUTES
)
SELECT source_path, count(DISTINCT file_id) AS times_taken, count(DISTINCT file_sha256) AS versions_taken,
       max(processed_at) AS last_taken_at, coalesce(bool_or(file_sha256 = seen_sha256), false) AS is_known
FROM polled LEFT JOIN processed_files USING (source_path)
GROUP BY source_path
