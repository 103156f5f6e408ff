SELECT DISTINCT * FROM holder_history
QUALIFY reference_date = MAX(reference_date) OVER (PARTITION BY holder_id)
