-- Silences of more than ten minutes, up to the check on 2025-03-10.
WITH beats AS (
    SELECT DISTINCT deadman_token, ended_at AS silent_from
    FROM run_log
    WHERE regexp_matches(deadman_token, '[^\s\v\x85\pZ]') AND ended_at <= TIMESTAMPTZ '2025-03-10 00:00:00+00'
), pauses AS (
    SELECT
        *,
        lead(silent_from) OVER (PARTITION BY deadman_token ORDER BY silent_from) AS next_beat_at,
        epoch_us(coalesce(next_beat_at, TIMESTAMPTZ '2025-03-10 00:00:00+00')) - epoch_us(silent_from) AS silent_us
    FROM beats
)
SELECT deadman_token, silent_from, next_beat_at, silent_us // 1000 AS silent_ms FROM pauses WHERE silent_us > 600000000
