-- What each calendar month holds from each store.
SELECT
    strftime(timezone('UTC', archived_at), '%Y%m') AS archive_month,
    store_name,
    count(*) AS event_count,
    count(DISTINCT (source_path, file_sha256)) AS file_count,
    count(*) FILTER (NOT sent_syslog) AS unsent_events,
    min(archived_at) AS first_archived_at,
    max(archived_at) AS last_archived_at
FROM archived_events
GROUP BY ALL
