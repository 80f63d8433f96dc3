-- The repeats of each hash, split at gaps of more than 30 minutes.
WITH marked AS (
    SELECT
        *,
        epoch_us(archived_at)
            - lag(epoch_us(archived_at)) OVER (PARTITION BY content_hash ORDER BY archived_at) AS gap_us
    FROM archived_events
    WHERE content_hash <> ''
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 1800000000) OVER (PARTITION BY content_hash ORDER BY archived_at) AS episode_no
    FROM marked
)
SELECT
    content_hash,
    min(archived_at) AS started_at,
    max(archived_at) AS ended_at,
    count(*) AS event_count,
    coalesce(min(alert_level) FILTER (alert_level IN ('critical', 'warning')), 'unknown') AS worst_level
FROM numbered
GROUP BY content_hash, episode_no
