-- Pairs of codes in the same hour at the same station.
WITH members AS (
    SELECT DISTINCT cccc, floor(epoch(archived_at) / 3600) AS hour_no, event_json ->> '$.code' AS code
    FROM archived_events
    WHERE cccc NOT IN ('', 'none')
        AND CASE WHEN json_valid(event_json) THEN json_type(event_json, '$.code') = 'VARCHAR' END
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS baskets FROM members
), pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted a JOIN counted b ON a.cccc = b.cccc AND a.hour_no = b.hour_no AND a.code < b.code
    GROUP BY ALL
)
SELECT *, baskets_both * (SELECT count(DISTINCT (cccc, hour_no)) FROM members) / (baskets_a * baskets_b) AS lift
FROM pairs
