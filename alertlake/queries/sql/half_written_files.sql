-- The file versions with which the path's next version begins.
WITH versions AS (
    SELECT source_path, raw_bytes, min(seen_at) AS first_seen_at
    FROM alert_files
    WHERE NOT is_dir AND octet_length(raw_bytes) > 0
    GROUP BY ALL
), pairs AS (
    SELECT *, lead(raw_bytes) OVER history AS next_bytes, lead(first_seen_at) OVER history AS next_seen_at
    FROM versions
    WINDOW history AS (PARTITION BY source_path ORDER BY first_seen_at)
)
SELECT
    source_path,
    sha256(raw_bytes) AS file_sha256,
    octet_length(raw_bytes) AS size_bytes,
    sha256(next_bytes) AS next_sha256,
    octet_length(next_bytes) AS next_size_bytes,
    (epoch_us(next_seen_at) - epoch_us(first_seen_at)) // 1000 AS wait_ms
FROM pairs
WHERE starts_with(hex(next_bytes), hex(raw_bytes))
