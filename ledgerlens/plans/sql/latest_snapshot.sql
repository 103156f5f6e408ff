SELECT * FROM balance_snapshots
WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM balance_snapshots)
