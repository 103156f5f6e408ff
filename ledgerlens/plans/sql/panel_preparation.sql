SELECT
  holder_id,
  reference_date,
  target,
  COALESCE(CASE WHEN CAST(CAST(age AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(age AS DOUBLE) END, -9999.0) AS age,
  COALESCE(CASE WHEN CAST(CAST(tenure_months AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(tenure_months AS DOUBLE) END, -9999.0) AS tenure_months,
  COALESCE(segment, 'missing') AS segment,
  COALESCE(branch_area, 'missing') AS branch_area,
  COALESCE(CASE WHEN CAST(CAST(bal_sight_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_sight_avg_3m AS DOUBLE) END, -9999.0) AS bal_sight_avg_3m,
  COALESCE(CASE WHEN CAST(CAST(bal_time_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_time_avg_3m AS DOUBLE) END, -9999.0) AS bal_time_avg_3m,
  COALESCE(CASE WHEN CAST(CAST(bal_securities_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_securities_avg_3m AS DOUBLE) END, -9999.0) AS bal_securities_avg_3m,
  COALESCE(CASE WHEN CAST(CAST(bal_managed_avg_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(bal_managed_avg_3m AS DOUBLE) END, -9999.0) AS bal_managed_avg_3m,
  COALESCE(CASE WHEN CAST(CAST(loan_exposure AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(loan_exposure AS DOUBLE) END, -9999.0) AS loan_exposure,
  COALESCE(CASE WHEN CAST(CAST(mov_in_sum_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(mov_in_sum_3m AS DOUBLE) END, 0.0) AS mov_in_sum_3m,
  COALESCE(CASE WHEN CAST(CAST(mov_out_sum_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(mov_out_sum_3m AS DOUBLE) END, 0.0) AS mov_out_sum_3m,
  COALESCE(CASE WHEN CAST(CAST(mov_cnt_3m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(mov_cnt_3m AS DOUBLE) END, 0.0) AS mov_cnt_3m,
  COALESCE(CASE WHEN CAST(CAST(pos_cnt_1m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(pos_cnt_1m AS DOUBLE) END, 0.0) AS pos_cnt_1m,
  COALESCE(CASE WHEN CAST(CAST(atm_cnt_1m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(atm_cnt_1m AS DOUBLE) END, 0.0) AS atm_cnt_1m,
  COALESCE(CASE WHEN CAST(CAST(salary_flag AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(salary_flag AS DOUBLE) END, -9999.0) AS salary_flag,
  COALESCE(CASE WHEN CAST(CAST(card_spend_mean_6m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(card_spend_mean_6m AS DOUBLE) END, -9999.0) AS card_spend_mean_6m,
  COALESCE(CASE WHEN CAST(CAST(util_ratio_1y AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(util_ratio_1y AS DOUBLE) END, -9999.0) AS util_ratio_1y,
  COALESCE(CASE WHEN CAST(CAST(days_since_last_login AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(days_since_last_login AS DOUBLE) END, -9999.0) AS days_since_last_login,
  COALESCE(CASE WHEN CAST(CAST(complaints_cnt_12m AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(complaints_cnt_12m AS DOUBLE) END, 0.0) AS complaints_cnt_12m,
  COALESCE(CASE WHEN CAST(CAST(income_est AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(income_est AS DOUBLE) END, -9999.0) AS income_est,
  COALESCE(CASE WHEN CAST(CAST(ratio_metric AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(ratio_metric AS DOUBLE) END, -9999.0) AS ratio_metric,
  COALESCE(CASE WHEN CAST(CAST(constant_flag AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(constant_flag AS DOUBLE) END, -9999.0) AS constant_flag,
  COALESCE(CASE WHEN CAST(CAST(legacy_code AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(legacy_code AS DOUBLE) END, -9999.0) AS legacy_code,
  COALESCE(CASE WHEN CAST(CAST(ext_score AS DOUBLE) AS VARCHAR) = 'nan' THEN NULL ELSE CAST(ext_score AS DOUBLE) END, -9999.0) AS ext_score
FROM feature_panel
