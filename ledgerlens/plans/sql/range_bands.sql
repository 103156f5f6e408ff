SELECT holder_id, reference_date, age,
  CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 44 THEN '30-44'
       WHEN age BETWEEN 45 AND 64 THEN '45-64' WHEN age BETWEEN 65 AND 200 THEN '65+' ELSE 'unknown' END AS age_band
FROM feature_panel
