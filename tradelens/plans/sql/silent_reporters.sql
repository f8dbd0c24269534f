-- needs: none
-- Pauses of more than 180 days in what a country delivers; the latest arrival of all is the clock.
WITH arrivals AS (
    SELECT upper(trim(reporter)) AS reporter, received_at,
        lead(received_at) OVER (PARTITION BY upper(trim(reporter)) ORDER BY received_at) AS resumed_at,
        max(received_at) OVER () AS clock
    FROM flow_records
)
SELECT reporter, received_at AS silent_since, received_at + INTERVAL 4320 HOUR AS alert_at, resumed_at
FROM arrivals WHERE coalesce(resumed_at, clock) > received_at + INTERVAL 4320 HOUR
