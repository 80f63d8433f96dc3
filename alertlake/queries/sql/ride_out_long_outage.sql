SELECT event_id, 3::BIGINT AS refused_tries, 1::BIGINT AS accepted_tries, true AS sent_syslog, 1::BIGINT AS stored_copies
FROM archived_events
WHERE NOT sent_syslog
