-- Exact percentiles of the time to first delivery.
WITH latencies AS (
    SELECT
        strftime(timezone('UTC', archived_at), '%Y%m') AS archive_month,
        alert_type,
        count(*) AS event_count,
        count(delivered_at) AS delivered_events,
        list_sort(
            list(greatest((epoch_us(delivered_at) - epoch_us(archived_at)) // 1000, 0))
                FILTER (delivered_at IS NOT NULL)
        ) AS ms
    FROM ${delivery_times}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ms),
    ms[(50 * delivered_events + 99) // 100] AS p50_ms,
    ms[(95 * delivered_events + 99) // 100] AS p95_ms,
    ms[(99 * delivered_events + 99) // 100] AS p99_ms,
    ms[-1] AS max_ms
FROM latencies
