-- The ledger after it is reconciled with the archive on 2025-03-15.
SELECT
    file_id,
    coalesce(complete, p.all_sent) AS all_sent,
    coalesce(complete, p.deleted) AS deleted,
    CASE WHEN complete AND NOT p.deleted THEN TIMESTAMPTZ '2025-03-15 00:00:00+00' ELSE p.deleted_at END AS deleted_at,
    CASE
        WHEN complete AND NOT p.deleted AND source_path NOT IN (SELECT source_path FROM alert_files) THEN 'file missing'
        WHEN complete AND NOT (p.deleted AND p.all_sent) THEN ''
        ELSE p.last_error
    END AS last_error
FROM processed_files p LEFT JOIN ${fully_sent_files} USING (source_path, file_sha256)
