SELECT application_id, holder_id, submitted_at, checking_status, duration_months, credit_history, purpose,
  CAST(amount AS DOUBLE) AS amount, savings_band, employment_band, instalment_rate, age, existing_credits, dependents,
  CAST(label - 1 AS INTEGER) AS target
FROM applications WHERE label IN (1, 2)
