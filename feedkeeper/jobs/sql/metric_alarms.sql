-- Alarm windows of the monitoring samples under the preset rules.
WITH d AS (
  SELECT DISTINCT metric_name, resource, sample_time, value FROM monitor_samples WHERE value IS NOT NULL AND sample_time IS NOT NULL
),
w AS (
  SELECT metric_name, resource, to_timestamp(floor(epoch(sample_time) / 300) * 300) AS window_start,
         max(value) AS stat_max, sum(value) AS stat_sum
  FROM d GROUP BY ALL
),
s AS (
  SELECT metric_name, resource, window_start,
         CASE metric_name WHEN 'iterator_age_ms' THEN stat_max WHEN 'quarantine_backlog' THEN stat_max WHEN 'write_throttle_events' THEN stat_sum END AS stat_value,
         CASE metric_name WHEN 'iterator_age_ms' THEN 300000 WHEN 'quarantine_backlog' THEN 100 WHEN 'write_throttle_events' THEN 0 END AS threshold,
         CASE metric_name WHEN 'iterator_age_ms' THEN 3 WHEN 'quarantine_backlog' THEN 2 WHEN 'write_throttle_events' THEN 2 END AS periods
  FROM w
),
b AS (SELECT * FROM s WHERE stat_value > threshold)
SELECT b.metric_name, b.resource, b.window_start, b.window_start + INTERVAL 5 MINUTE AS window_end, b.stat_value
FROM b
WHERE (SELECT count(*) FROM b p WHERE p.metric_name = b.metric_name AND p.resource = b.resource
        AND p.window_start BETWEEN b.window_start - (b.periods - 1) * INTERVAL 5 MINUTE AND b.window_start) = b.periods
