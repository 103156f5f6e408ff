WITH mv AS (SELECT DISTINCT * FROM movements), a AS (
  SELECT holder_id,
    COALESCE(SUM(CASE WHEN category = 'POS_PAYMENT' THEN ABS(CAST(amount AS DOUBLE)) END), 0.0) AS pos_A,
    CAST(COUNT(CASE WHEN category = 'POS_PAYMENT' THEN amount END) AS BIGINT) AS pos_N,
    COALESCE(SUM(CASE WHEN category = 'ATM_WITHDRAWAL' THEN ABS(CAST(amount AS DOUBLE)) END), 0.0) AS atm_A,
    CAST(COUNT(CASE WHEN category = 'ATM_WITHDRAWAL' THEN amount END) AS BIGINT) AS atm_N,
    COALESCE(SUM(CASE WHEN category = 'TRANSFER_OUT' THEN ABS(CAST(amount AS DOUBLE)) END), 0.0) AS trf_A,
    CAST(COUNT(CASE WHEN category = 'TRANSFER_OUT' THEN amount END) AS BIGINT) AS trf_N
  FROM mv GROUP BY holder_id
)
SELECT holder_id, pos_A, pos_N, CASE WHEN pos_N = 0 THEN NULL ELSE pos_A / pos_N END AS pos_AVG,
  atm_A, atm_N, CASE WHEN atm_N = 0 THEN NULL ELSE atm_A / atm_N END AS atm_AVG,
  trf_A, trf_N, CASE WHEN trf_N = 0 THEN NULL ELSE trf_A / trf_N END AS trf_AVG
FROM a
