-- Stock movement deliveries of landing days that carry a ready marker.
SELECT * FROM movement_events WHERE bronze_date IN (SELECT manifest_date FROM ready_markers)
