-- Critical events that follow a warning at their station within 30 minutes.
SELECT
    event_id,
    cccc,
    archived_at,
    lag(event_id) OVER station AS warning_event_id,
    (epoch_us(archived_at) - lag(epoch_us(archived_at)) OVER station) // 1000 AS notice_ms
FROM archived_events
WHERE cccc NOT IN ('', 'none') AND alert_level IN ('warning', 'critical')
WINDOW station AS (PARTITION BY cccc ORDER BY archived_at, event_id)
QUALIFY alert_level = 'critical'
    AND lag(alert_level) OVER station = 'warning'
    AND epoch_us(archived_at) - lag(epoch_us(archived_at)) OVER station <= 1800000000
