-- Hourly counts from February 2025 on, against each station's earlier hours.
WITH hours AS (
    SELECT cccc, to_timestamp(floor(epoch(archived_at) / 3600) * 3600) AS hour_start, count(*) AS event_count
    FROM archived_events
    WHERE cccc NOT IN ('', 'none')
    GROUP BY ALL
), baselines AS (
    SELECT cccc, count(*) AS hour_count, avg(event_count) AS baseline_mean, stddev_pop(event_count) AS deviation
    FROM hours
    WHERE hour_start < TIMESTAMPTZ '2025-02-01 00:00:00+00'
    GROUP BY cccc
)
SELECT
    cccc,
    hour_start,
    event_count,
    coalesce(hour_count, 0) AS baseline_hours,
    baseline_mean,
    (event_count - baseline_mean) / nullif(deviation, 0) AS storm_score
FROM hours LEFT JOIN baselines USING (cccc)
WHERE hour_start >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
