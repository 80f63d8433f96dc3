-- The files on which archive and ledger disagree.
WITH files AS (
    SELECT
        source_path,
        file_sha256,
        count(file_id) AS ledger_rows,
        count(event_index) AS event_rows,
        count(DISTINCT event_index) AS distinct_indexes,
        list_sort(list_distinct(list(event_index))) AS indexes
    FROM (FROM archived_events UNION ALL BY NAME FROM processed_files)
    GROUP BY ALL
)
SELECT
    source_path,
    file_sha256,
    CASE
        WHEN ledger_rows = 0 THEN 'no_ledger_row'
        WHEN event_rows = 0 THEN 'no_events'
        WHEN indexes <> range(distinct_indexes) THEN 'index_gap'
        WHEN ledger_rows > 1 OR event_rows > distinct_indexes THEN 'taken_twice'
    END AS problem,
    ledger_rows,
    event_rows,
    distinct_indexes
FROM files
WHERE problem IS NOT NULL
