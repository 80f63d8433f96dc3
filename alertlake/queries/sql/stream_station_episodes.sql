-- The events of each station, split at gaps of more than 15 minutes.
WITH marked AS (
    SELECT *, epoch_us(archived_at) - lag(epoch_us(archived_at)) OVER (PARTITION BY cccc ORDER BY archived_at) AS gap_us
    FROM archived_events
    WHERE cccc NOT IN ('', 'none')
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 900000000) OVER (PARTITION BY cccc ORDER BY archived_at) AS episode_no
    FROM marked
)
SELECT
    cccc,
    min(archived_at) AS started_at,
    max(archived_at) AS ended_at,
    count(*) AS event_count,
    count(*) FILTER (alert_level = 'critical') AS critical_events
FROM numbered
GROUP BY cccc, episode_no
