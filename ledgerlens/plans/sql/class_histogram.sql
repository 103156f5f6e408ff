SELECT target, CAST(LEAST(1 + FLOOR(ext_score * 10), 10) AS INTEGER) AS bucket,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM feature_panel
WHERE ext_score IS NOT NULL
GROUP BY 1, 2
