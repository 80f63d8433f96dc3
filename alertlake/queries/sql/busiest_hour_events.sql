WITH hours AS (
    SELECT *, floor(epoch_us(archived_at) / 3600000000) AS hour FROM archived_events
)
SELECT event_id, archived_at, alert_type, alert_level, cccc, event_json
FROM hours
WHERE hour = (SELECT hour FROM hours GROUP BY hour ORDER BY count(*) DESC, hour LIMIT 1)
