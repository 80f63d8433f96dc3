-- Ledger state after the logged deletions and moves.
WITH actions AS (
    SELECT
        file_id,
        max(acted_at) FILTER (succeeded) AS removed_at,
        last(
            CASE
                WHEN action_kind = 'delete' AND succeeded THEN ''
                WHEN action_kind = 'delete' THEN concat('delete failed: ', action_detail)
                WHEN succeeded THEN concat('moved to error_dir: ', action_detail)
                ELSE concat('move to error_dir failed: ', action_detail)
            END
            ORDER BY acted_at, succeeded, action_kind, coalesce(action_detail, '')
        ) AS note
    FROM file_actions
    WHERE action_kind IN ('delete', 'move')
    GROUP BY file_id
)
SELECT
    file_id,
    p.deleted OR removed_at IS NOT NULL AS deleted,
    coalesce(removed_at, p.deleted_at) AS deleted_at,
    coalesce(note, p.last_error) AS last_error
FROM processed_files p LEFT JOIN actions USING (file_id)
