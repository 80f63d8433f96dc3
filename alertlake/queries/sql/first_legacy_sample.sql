-- The first raw alert of each store's most preferred table.
WITH firsts AS (
    SELECT
        *,
        list_position(
            ['dev_alert_events', 'iec_alert_events', 'business_alert_events', 'general_alert_events'], origin_table
        ) AS preference
    FROM legacy_alerts
    WHERE raw_content <> '' AND preference > 0
    QUALIFY row_number() OVER (PARTITION BY store_name ORDER BY preference, legacy_id) = 1
)
SELECT store_name, origin_table, legacy_id, coalesce(raw_content, '{}') AS raw_content
FROM (SELECT DISTINCT store_name FROM legacy_alerts) LEFT JOIN firsts USING (store_name)
