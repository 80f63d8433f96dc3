-- The station tags of each content hash.
SELECT
    content_hash,
    list_sort(list_distinct(list(cccc))) AS tag_list,
    count(DISTINCT cccc)::INT AS tag_count,
    count(DISTINCT cccc) <= 1 AS is_stable,
    count(*) - count(cccc) AS null_tags,
    count(*) AS event_count
FROM archived_events
WHERE content_hash <> ''
GROUP BY content_hash
