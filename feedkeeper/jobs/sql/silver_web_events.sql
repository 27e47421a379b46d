-- Silver web events: per event id the latest valid event, ties settled by the other fields as they came;
-- the user hashed, the properties left out.
WITH typed AS (
  SELECT event_id, timezone('UTC', ts) AS event_time, event_type, user_id, TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(18, 2)) AS value, props
  FROM events
  WHERE event_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_time DESC, event_type DESC, user_id DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST
  ) AS place
  FROM typed
)
SELECT
  event_id, event_time, event_time AS ingested_at, event_type, sha256(CAST(user_id AS VARCHAR)) AS user_id, value,
  CAST(timezone('UTC', event_time) AS DATE) AS event_date,
  'web-events' AS source_system, 1 AS contract_version, TIMESTAMPTZ '2026-05-12 00:00:00+00' AS processed_at
FROM ranked
WHERE place = 1
