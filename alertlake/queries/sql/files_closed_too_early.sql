-- Ledger rows that claim more than the archive's delivery state shows.
SELECT
    file_id,
    source_path,
    file_sha256,
    deleted AND NOT starts_with(coalesce(last_error, ''), 'moved to error_dir: ') AS source_deleted,
    count(*) AS unsent_events,
    min(archived_at) AS unsent_since
FROM processed_files JOIN archived_events USING (source_path, file_sha256)
WHERE NOT sent_syslog AND (all_sent OR source_deleted)
GROUP BY ALL
