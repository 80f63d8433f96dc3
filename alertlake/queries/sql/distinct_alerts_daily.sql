-- Different, new and accumulated hashes per day.
WITH dated AS (
    SELECT
        content_hash,
        timezone('UTC', archived_at)::DATE AS archive_day,
        min(archive_day) OVER (PARTITION BY content_hash) AS first_day
    FROM archived_events
    WHERE content_hash <> ''
), days AS (
    SELECT
        archive_day,
        count(*) AS event_count,
        count(DISTINCT content_hash) AS distinct_hashes,
        count(DISTINCT content_hash) FILTER (first_day = archive_day) AS new_hashes
    FROM dated
    GROUP BY archive_day
)
SELECT *, (SELECT count(DISTINCT content_hash) FROM dated WHERE dated.archive_day <= days.archive_day) AS hashes_so_far
FROM days
