SELECT movement_id, holder_id, loaded_at, CAST(COUNT(movement_id) OVER (PARTITION BY movement_id) AS BIGINT) AS copies
FROM movements
