-- Volumes by month, type and level, with subtotals.
SELECT
    archive_month,
    alert_type,
    shown_level AS alert_level,
    count(*) AS event_count,
    count(*) FILTER (content_hash = '') AS dead_letters,
    count(*) FILTER (NOT sent_syslog) AS unsent_events,
    count(DISTINCT nullif(content_hash, '')) AS distinct_hashes
FROM (
    SELECT
        *,
        strftime(timezone('UTC', archived_at), '%Y%m') AS archive_month,
        CASE WHEN regexp_matches(alert_level, '[^\s\v\x85\pZ]') THEN alert_level ELSE 'unknown' END AS shown_level
    FROM archived_events
)
GROUP BY ROLLUP (archive_month, alert_type, shown_level)
