-- The stores that a replay from 2025-01-20, run in March 2025, reads.
WITH stores AS (
    SELECT
        store_name,
        CASE WHEN regexp_full_match(store_name, 'alerts_\d{4}(0[1-9]|1[0-2])\.db')
            THEN store_name[8:13]
        END AS store_month,
        count(*) AS event_count,
        count(*) FILTER (archived_at >= TIMESTAMPTZ '2025-01-20 00:00:00+00') AS events_since_start
    FROM archived_events
    GROUP BY store_name
), judged AS (
    SELECT *, coalesce(store_month BETWEEN '202501' AND '202503', false) AS selected FROM stores
)
SELECT
    store_name,
    store_month,
    selected,
    CASE WHEN selected THEN row_number() OVER (PARTITION BY selected ORDER BY store_month) END::INT AS read_order,
    event_count,
    events_since_start
FROM judged
