-- The files that have events, and none unsent.
SELECT source_path, file_sha256, true AS complete
FROM archived_events
GROUP BY source_path, file_sha256
HAVING bool_and(sent_syslog)
