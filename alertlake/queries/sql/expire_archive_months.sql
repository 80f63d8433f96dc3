WITH records AS (
    SELECT 'event' AS record_kind, event_id AS record_id, archived_at AS recorded_at, source_path, file_sha256
    FROM archived_events
    UNION ALL
    SELECT 'ledger', file_id, processed_at, source_path, file_sha256
    FROM processed_files
),
judged AS (
    SELECT record_kind,
           record_id,
           strftime(make_timestamp(epoch_us(recorded_at)), '%Y%m') AS record_month,
           CASE
               WHEN record_month >= '202501' THEN 'recent'
               WHEN (source_path, file_sha256) IN (
                   SELECT source_path, file_sha256 FROM archived_events WHERE NOT sent_syslog) THEN 'unsent'
               WHEN (source_path, file_sha256) IN (
                   SELECT source_path, file_sha256 FROM processed_files WHERE NOT deleted) THEN 'open'
               WHEN record_kind = 'ledger' AND (source_path, file_sha256) IN (
                   SELECT source_path, sha256(raw_bytes) FROM alert_files
                   WHERE NOT is_dir AND octet_length(raw_bytes) > 0) THEN 'in_inbox'
           END AS kept_for
    FROM records
)
FROM judged
WHERE kept_for IS NOT NULL
