-- File name, source type and inferred alert type of each path.
SELECT DISTINCT
    source_path,
    string_split(source_path, '/')[-1] AS filename,
    CASE WHEN contains(filename, '.') THEN lower(string_split(filename, '.')[-1]) ELSE '' END AS source_type,
    CASE
        WHEN source_path ILIKE '%/dev/%' THEN 'dev'
        WHEN source_path ILIKE '%/iec/%' THEN 'iec'
        WHEN source_path ILIKE '%/business/%' THEN 'business'
        WHEN source_path ILIKE '%/general/%' THEN 'general'
        WHEN source_type = 'alarm' THEN 'dev'
        ELSE 'unknown'
    END AS alert_type
FROM alert_files
WHERE NOT is_dir
