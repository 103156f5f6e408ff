WITH p AS (
  SELECT CAST(target AS DOUBLE) AS target,
    CASE WHEN CAST(CAST(age AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(age AS DOUBLE) END AS age,
    CASE WHEN CAST(CAST(tenure_months AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(tenure_months AS DOUBLE) END AS tenure_months,
    CASE WHEN CAST(CAST(bal_sight_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_sight_avg_3m AS DOUBLE) END AS bal_sight_avg_3m,
    CASE WHEN CAST(CAST(bal_time_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_time_avg_3m AS DOUBLE) END AS bal_time_avg_3m,
    CASE WHEN CAST(CAST(bal_securities_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_securities_avg_3m AS DOUBLE) END AS bal_securities_avg_3m,
    CASE WHEN CAST(CAST(bal_managed_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_managed_avg_3m AS DOUBLE) END AS bal_managed_avg_3m,
    CASE WHEN CAST(CAST(loan_exposure AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(loan_exposure AS DOUBLE) END AS loan_exposure,
    CASE WHEN CAST(CAST(mov_in_sum_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(mov_in_sum_3m AS DOUBLE) END AS mov_in_sum_3m,
    CASE WHEN CAST(CAST(mov_out_sum_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(mov_out_sum_3m AS DOUBLE) END AS mov_out_sum_3m,
    CASE WHEN CAST(CAST(mov_cnt_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(mov_cnt_3m AS DOUBLE) END AS mov_cnt_3m,
    CASE WHEN CAST(CAST(pos_cnt_1m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(pos_cnt_1m AS DOUBLE) END AS pos_cnt_1m,
    CASE WHEN CAST(CAST(atm_cnt_1m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(atm_cnt_1m AS DOUBLE) END AS atm_cnt_1m,
    CASE WHEN CAST(CAST(salary_flag AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(salary_flag AS DOUBLE) END AS salary_flag,
    CASE WHEN CAST(CAST(card_spend_mean_6m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(card_spend_mean_6m AS DOUBLE) END AS card_spend_mean_6m,
    CASE WHEN CAST(CAST(util_ratio_1y AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(util_ratio_1y AS DOUBLE) END AS util_ratio_1y,
    CASE WHEN CAST(CAST(days_since_last_login AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(days_since_last_login AS DOUBLE) END AS days_since_last_login,
    CASE WHEN CAST(CAST(complaints_cnt_12m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(complaints_cnt_12m AS DOUBLE) END AS complaints_cnt_12m,
    CASE WHEN CAST(CAST(income_est AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(income_est AS DOUBLE) END AS income_est,
    CASE WHEN CAST(CAST(ratio_metric AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(ratio_metric AS DOUBLE) END AS ratio_metric,
    CASE WHEN CAST(CAST(constant_flag AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(constant_flag AS DOUBLE) END AS constant_flag,
    CASE WHEN CAST(CAST(legacy_code AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(legacy_code AS DOUBLE) END AS legacy_code,
    CASE WHEN CAST(CAST(ext_score AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(ext_score AS DOUBLE) END AS ext_score
  FROM feature_panel
), c AS (
  SELECT 'age' AS feature_name, CAST(COUNT(age) AS BIGINT) AS n, corr(target, age) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_name, CAST(COUNT(tenure_months) AS BIGINT) AS n, corr(target, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_name, CAST(COUNT(bal_sight_avg_3m) AS BIGINT) AS n, corr(target, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_name, CAST(COUNT(bal_time_avg_3m) AS BIGINT) AS n, corr(target, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_name, CAST(COUNT(bal_securities_avg_3m) AS BIGINT) AS n, corr(target, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_name, CAST(COUNT(bal_managed_avg_3m) AS BIGINT) AS n, corr(target, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_name, CAST(COUNT(loan_exposure) AS BIGINT) AS n, corr(target, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_name, CAST(COUNT(mov_in_sum_3m) AS BIGINT) AS n, corr(target, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_name, CAST(COUNT(mov_out_sum_3m) AS BIGINT) AS n, corr(target, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_name, CAST(COUNT(mov_cnt_3m) AS BIGINT) AS n, corr(target, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_name, CAST(COUNT(pos_cnt_1m) AS BIGINT) AS n, corr(target, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_name, CAST(COUNT(atm_cnt_1m) AS BIGINT) AS n, corr(target, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_name, CAST(COUNT(salary_flag) AS BIGINT) AS n, corr(target, salary_flag) AS r FROM p
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_name, CAST(COUNT(card_spend_mean_6m) AS BIGINT) AS n, corr(target, card_spend_mean_6m) AS r FROM p
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_name, CAST(COUNT(util_ratio_1y) AS BIGINT) AS n, corr(target, util_ratio_1y) AS r FROM p
  UNION ALL
  SELECT 'days_since_last_login' AS feature_name, CAST(COUNT(days_since_last_login) AS BIGINT) AS n, corr(target, days_since_last_login) AS r FROM p
  UNION ALL
  SELECT 'complaints_cnt_12m' AS feature_name, CAST(COUNT(complaints_cnt_12m) AS BIGINT) AS n, corr(target, complaints_cnt_12m) AS r FROM p
  UNION ALL
  SELECT 'income_est' AS feature_name, CAST(COUNT(income_est) AS BIGINT) AS n, corr(target, income_est) AS r FROM p
  UNION ALL
  SELECT 'ratio_metric' AS feature_name, CAST(COUNT(ratio_metric) AS BIGINT) AS n, corr(target, ratio_metric) AS r FROM p
  UNION ALL
  SELECT 'constant_flag' AS feature_name, CAST(COUNT(constant_flag) AS BIGINT) AS n, corr(target, constant_flag) AS r FROM p
  UNION ALL
  SELECT 'legacy_code' AS feature_name, CAST(COUNT(legacy_code) AS BIGINT) AS n, corr(target, legacy_code) AS r FROM p
  UNION ALL
  SELECT 'ext_score' AS feature_name, CAST(COUNT(ext_score) AS BIGINT) AS n, corr(target, ext_score) AS r FROM p
)
SELECT feature_name, n, CASE WHEN n < 2 OR r IS NULL OR isnan(r) THEN 0.0 ELSE r END AS r FROM c
