-- The five most frequent hashes of each station.
SELECT
    cccc,
    row_number() OVER (PARTITION BY cccc ORDER BY count(*) DESC, content_hash)::INT AS noise_rank,
    content_hash,
    count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY cccc) AS station_share
FROM archived_events
WHERE cccc NOT IN ('', 'none') AND content_hash <> ''
GROUP BY cccc, content_hash
QUALIFY noise_rank <= 5
