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
  SELECT 'age' AS feature_1, 'tenure_months' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND tenure_months IS NOT NULL) AS BIGINT) AS n, corr(tenure_months, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'bal_sight_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND bal_sight_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_sight_avg_3m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'bal_time_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND bal_time_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_time_avg_3m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'bal_securities_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND bal_securities_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_securities_avg_3m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'bal_managed_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND bal_managed_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_managed_avg_3m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'loan_exposure' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND loan_exposure IS NOT NULL) AS BIGINT) AS n, corr(loan_exposure, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'mov_in_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND mov_in_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_in_sum_3m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'mov_out_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND mov_out_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_out_sum_3m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'mov_cnt_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND mov_cnt_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_cnt_3m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'pos_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND pos_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(pos_cnt_1m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, age) AS r FROM p
  UNION ALL
  SELECT 'age' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE age IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, age) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'bal_sight_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND bal_sight_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_sight_avg_3m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'bal_time_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND bal_time_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_time_avg_3m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'bal_securities_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND bal_securities_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_securities_avg_3m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'bal_managed_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND bal_managed_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_managed_avg_3m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'loan_exposure' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND loan_exposure IS NOT NULL) AS BIGINT) AS n, corr(loan_exposure, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'mov_in_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND mov_in_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_in_sum_3m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'mov_out_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND mov_out_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_out_sum_3m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'mov_cnt_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND mov_cnt_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_cnt_3m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'pos_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND pos_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(pos_cnt_1m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE tenure_months IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, tenure_months) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'bal_time_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND bal_time_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_time_avg_3m, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'bal_securities_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND bal_securities_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_securities_avg_3m, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'bal_managed_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND bal_managed_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_managed_avg_3m, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'loan_exposure' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND loan_exposure IS NOT NULL) AS BIGINT) AS n, corr(loan_exposure, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'mov_in_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND mov_in_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_in_sum_3m, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'mov_out_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND mov_out_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_out_sum_3m, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'mov_cnt_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND mov_cnt_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_cnt_3m, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'pos_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND pos_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(pos_cnt_1m, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, bal_sight_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'bal_securities_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND bal_securities_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_securities_avg_3m, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'bal_managed_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND bal_managed_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_managed_avg_3m, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'loan_exposure' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND loan_exposure IS NOT NULL) AS BIGINT) AS n, corr(loan_exposure, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'mov_in_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND mov_in_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_in_sum_3m, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'mov_out_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND mov_out_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_out_sum_3m, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'mov_cnt_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND mov_cnt_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_cnt_3m, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'pos_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND pos_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(pos_cnt_1m, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_time_avg_3m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, bal_time_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'bal_managed_avg_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND bal_managed_avg_3m IS NOT NULL) AS BIGINT) AS n, corr(bal_managed_avg_3m, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'loan_exposure' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND loan_exposure IS NOT NULL) AS BIGINT) AS n, corr(loan_exposure, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'mov_in_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND mov_in_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_in_sum_3m, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'mov_out_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND mov_out_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_out_sum_3m, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'mov_cnt_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND mov_cnt_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_cnt_3m, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'pos_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND pos_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(pos_cnt_1m, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, bal_securities_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'loan_exposure' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND loan_exposure IS NOT NULL) AS BIGINT) AS n, corr(loan_exposure, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'mov_in_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND mov_in_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_in_sum_3m, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'mov_out_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND mov_out_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_out_sum_3m, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'mov_cnt_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND mov_cnt_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_cnt_3m, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'pos_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND pos_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(pos_cnt_1m, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, bal_managed_avg_3m) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'mov_in_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND mov_in_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_in_sum_3m, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'mov_out_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND mov_out_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_out_sum_3m, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'mov_cnt_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND mov_cnt_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_cnt_3m, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'pos_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND pos_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(pos_cnt_1m, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE loan_exposure IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, loan_exposure) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'mov_out_sum_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND mov_out_sum_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_out_sum_3m, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'mov_cnt_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND mov_cnt_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_cnt_3m, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'pos_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND pos_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(pos_cnt_1m, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_in_sum_3m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, mov_in_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'mov_cnt_3m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND mov_cnt_3m IS NOT NULL) AS BIGINT) AS n, corr(mov_cnt_3m, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'pos_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND pos_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(pos_cnt_1m, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_out_sum_3m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, mov_out_sum_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'pos_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND pos_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(pos_cnt_1m, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE mov_cnt_3m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, mov_cnt_3m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'atm_cnt_1m' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND atm_cnt_1m IS NOT NULL) AS BIGINT) AS n, corr(atm_cnt_1m, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE pos_cnt_1m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, pos_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_1, 'salary_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE atm_cnt_1m IS NOT NULL AND salary_flag IS NOT NULL) AS BIGINT) AS n, corr(salary_flag, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE atm_cnt_1m IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE atm_cnt_1m IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE atm_cnt_1m IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE atm_cnt_1m IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE atm_cnt_1m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE atm_cnt_1m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE atm_cnt_1m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE atm_cnt_1m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE atm_cnt_1m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, atm_cnt_1m) AS r FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_1, 'card_spend_mean_6m' AS feature_2, CAST(COUNT(*) FILTER (WHERE salary_flag IS NOT NULL AND card_spend_mean_6m IS NOT NULL) AS BIGINT) AS n, corr(card_spend_mean_6m, salary_flag) AS r FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE salary_flag IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, salary_flag) AS r FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE salary_flag IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, salary_flag) AS r FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE salary_flag IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, salary_flag) AS r FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE salary_flag IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, salary_flag) AS r FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE salary_flag IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, salary_flag) AS r FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE salary_flag IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, salary_flag) AS r FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE salary_flag IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, salary_flag) AS r FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE salary_flag IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, salary_flag) AS r FROM p
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_1, 'util_ratio_1y' AS feature_2, CAST(COUNT(*) FILTER (WHERE card_spend_mean_6m IS NOT NULL AND util_ratio_1y IS NOT NULL) AS BIGINT) AS n, corr(util_ratio_1y, card_spend_mean_6m) AS r FROM p
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE card_spend_mean_6m IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, card_spend_mean_6m) AS r FROM p
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE card_spend_mean_6m IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, card_spend_mean_6m) AS r FROM p
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE card_spend_mean_6m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, card_spend_mean_6m) AS r FROM p
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE card_spend_mean_6m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, card_spend_mean_6m) AS r FROM p
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE card_spend_mean_6m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, card_spend_mean_6m) AS r FROM p
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE card_spend_mean_6m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, card_spend_mean_6m) AS r FROM p
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE card_spend_mean_6m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, card_spend_mean_6m) AS r FROM p
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_1, 'days_since_last_login' AS feature_2, CAST(COUNT(*) FILTER (WHERE util_ratio_1y IS NOT NULL AND days_since_last_login IS NOT NULL) AS BIGINT) AS n, corr(days_since_last_login, util_ratio_1y) AS r FROM p
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE util_ratio_1y IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, util_ratio_1y) AS r FROM p
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE util_ratio_1y IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, util_ratio_1y) AS r FROM p
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE util_ratio_1y IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, util_ratio_1y) AS r FROM p
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE util_ratio_1y IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, util_ratio_1y) AS r FROM p
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE util_ratio_1y IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, util_ratio_1y) AS r FROM p
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE util_ratio_1y IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, util_ratio_1y) AS r FROM p
  UNION ALL
  SELECT 'days_since_last_login' AS feature_1, 'complaints_cnt_12m' AS feature_2, CAST(COUNT(*) FILTER (WHERE days_since_last_login IS NOT NULL AND complaints_cnt_12m IS NOT NULL) AS BIGINT) AS n, corr(complaints_cnt_12m, days_since_last_login) AS r FROM p
  UNION ALL
  SELECT 'days_since_last_login' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE days_since_last_login IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, days_since_last_login) AS r FROM p
  UNION ALL
  SELECT 'days_since_last_login' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE days_since_last_login IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, days_since_last_login) AS r FROM p
  UNION ALL
  SELECT 'days_since_last_login' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE days_since_last_login IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, days_since_last_login) AS r FROM p
  UNION ALL
  SELECT 'days_since_last_login' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE days_since_last_login IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, days_since_last_login) AS r FROM p
  UNION ALL
  SELECT 'days_since_last_login' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE days_since_last_login IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, days_since_last_login) AS r FROM p
  UNION ALL
  SELECT 'complaints_cnt_12m' AS feature_1, 'income_est' AS feature_2, CAST(COUNT(*) FILTER (WHERE complaints_cnt_12m IS NOT NULL AND income_est IS NOT NULL) AS BIGINT) AS n, corr(income_est, complaints_cnt_12m) AS r FROM p
  UNION ALL
  SELECT 'complaints_cnt_12m' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE complaints_cnt_12m IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, complaints_cnt_12m) AS r FROM p
  UNION ALL
  SELECT 'complaints_cnt_12m' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE complaints_cnt_12m IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, complaints_cnt_12m) AS r FROM p
  UNION ALL
  SELECT 'complaints_cnt_12m' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE complaints_cnt_12m IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, complaints_cnt_12m) AS r FROM p
  UNION ALL
  SELECT 'complaints_cnt_12m' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE complaints_cnt_12m IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, complaints_cnt_12m) AS r FROM p
  UNION ALL
  SELECT 'income_est' AS feature_1, 'ratio_metric' AS feature_2, CAST(COUNT(*) FILTER (WHERE income_est IS NOT NULL AND ratio_metric IS NOT NULL) AS BIGINT) AS n, corr(ratio_metric, income_est) AS r FROM p
  UNION ALL
  SELECT 'income_est' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE income_est IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, income_est) AS r FROM p
  UNION ALL
  SELECT 'income_est' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE income_est IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, income_est) AS r FROM p
  UNION ALL
  SELECT 'income_est' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE income_est IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, income_est) AS r FROM p
  UNION ALL
  SELECT 'ratio_metric' AS feature_1, 'constant_flag' AS feature_2, CAST(COUNT(*) FILTER (WHERE ratio_metric IS NOT NULL AND constant_flag IS NOT NULL) AS BIGINT) AS n, corr(constant_flag, ratio_metric) AS r FROM p
  UNION ALL
  SELECT 'ratio_metric' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE ratio_metric IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, ratio_metric) AS r FROM p
  UNION ALL
  SELECT 'ratio_metric' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE ratio_metric IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, ratio_metric) AS r FROM p
  UNION ALL
  SELECT 'constant_flag' AS feature_1, 'legacy_code' AS feature_2, CAST(COUNT(*) FILTER (WHERE constant_flag IS NOT NULL AND legacy_code IS NOT NULL) AS BIGINT) AS n, corr(legacy_code, constant_flag) AS r FROM p
  UNION ALL
  SELECT 'constant_flag' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE constant_flag IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, constant_flag) AS r FROM p
  UNION ALL
  SELECT 'legacy_code' AS feature_1, 'ext_score' AS feature_2, CAST(COUNT(*) FILTER (WHERE legacy_code IS NOT NULL AND ext_score IS NOT NULL) AS BIGINT) AS n, corr(ext_score, legacy_code) AS r FROM p
)
SELECT feature_1, feature_2, n, CASE WHEN n < 2 OR r IS NULL OR isnan(r) THEN 0.0 ELSE r END AS r FROM c
