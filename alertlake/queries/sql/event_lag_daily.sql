-- Lag between happening and archiving, by day and type.
SELECT
    timezone('UTC', archived_at)::DATE AS archive_day,
    alert_type,
    count(*) AS event_count,
    count(*) FILTER (event_time IS NULL) AS untimed_events,
    count(*) FILTER (event_time > archived_at) AS future_events,
    coalesce(max(lag_ms), 0) AS max_lag_ms,
    avg(lag_ms) AS mean_lag_ms
FROM (
    SELECT
        *,
        CASE WHEN event_time <= archived_at THEN (epoch_us(archived_at) - epoch_us(event_time)) // 1000 END AS lag_ms
    FROM archived_events JOIN ${event_times} USING (event_id)
)
GROUP BY ALL
