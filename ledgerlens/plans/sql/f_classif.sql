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
), g AS (
  SELECT 'age' AS feature_name, target AS g, COUNT(age) AS n, AVG(age) AS m, var_pop(age) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'tenure_months' AS feature_name, target AS g, COUNT(tenure_months) AS n, AVG(tenure_months) AS m, var_pop(tenure_months) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_name, target AS g, COUNT(bal_sight_avg_3m) AS n, AVG(bal_sight_avg_3m) AS m, var_pop(bal_sight_avg_3m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_name, target AS g, COUNT(bal_time_avg_3m) AS n, AVG(bal_time_avg_3m) AS m, var_pop(bal_time_avg_3m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_name, target AS g, COUNT(bal_securities_avg_3m) AS n, AVG(bal_securities_avg_3m) AS m, var_pop(bal_securities_avg_3m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_name, target AS g, COUNT(bal_managed_avg_3m) AS n, AVG(bal_managed_avg_3m) AS m, var_pop(bal_managed_avg_3m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'loan_exposure' AS feature_name, target AS g, COUNT(loan_exposure) AS n, AVG(loan_exposure) AS m, var_pop(loan_exposure) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_name, target AS g, COUNT(mov_in_sum_3m) AS n, AVG(mov_in_sum_3m) AS m, var_pop(mov_in_sum_3m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_name, target AS g, COUNT(mov_out_sum_3m) AS n, AVG(mov_out_sum_3m) AS m, var_pop(mov_out_sum_3m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_name, target AS g, COUNT(mov_cnt_3m) AS n, AVG(mov_cnt_3m) AS m, var_pop(mov_cnt_3m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_name, target AS g, COUNT(pos_cnt_1m) AS n, AVG(pos_cnt_1m) AS m, var_pop(pos_cnt_1m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_name, target AS g, COUNT(atm_cnt_1m) AS n, AVG(atm_cnt_1m) AS m, var_pop(atm_cnt_1m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'salary_flag' AS feature_name, target AS g, COUNT(salary_flag) AS n, AVG(salary_flag) AS m, var_pop(salary_flag) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_name, target AS g, COUNT(card_spend_mean_6m) AS n, AVG(card_spend_mean_6m) AS m, var_pop(card_spend_mean_6m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_name, target AS g, COUNT(util_ratio_1y) AS n, AVG(util_ratio_1y) AS m, var_pop(util_ratio_1y) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'days_since_last_login' AS feature_name, target AS g, COUNT(days_since_last_login) AS n, AVG(days_since_last_login) AS m, var_pop(days_since_last_login) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'complaints_cnt_12m' AS feature_name, target AS g, COUNT(complaints_cnt_12m) AS n, AVG(complaints_cnt_12m) AS m, var_pop(complaints_cnt_12m) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'income_est' AS feature_name, target AS g, COUNT(income_est) AS n, AVG(income_est) AS m, var_pop(income_est) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'ratio_metric' AS feature_name, target AS g, COUNT(ratio_metric) AS n, AVG(ratio_metric) AS m, var_pop(ratio_metric) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'constant_flag' AS feature_name, target AS g, COUNT(constant_flag) AS n, AVG(constant_flag) AS m, var_pop(constant_flag) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'legacy_code' AS feature_name, target AS g, COUNT(legacy_code) AS n, AVG(legacy_code) AS m, var_pop(legacy_code) AS v FROM p GROUP BY target
  UNION ALL
  SELECT 'ext_score' AS feature_name, target AS g, COUNT(ext_score) AS n, AVG(ext_score) AS m, var_pop(ext_score) AS v FROM p GROUP BY target
), s AS (
  SELECT feature_name, SUM(n) AS nn, COUNT(*) AS gg, SUM(n * m) / SUM(n) AS grand FROM g WHERE n > 0 GROUP BY feature_name
), t AS (
  SELECT s.feature_name, s.nn, s.gg,
    SUM(g.n * (g.m - s.grand) * (g.m - s.grand)) / (s.gg - 1) AS num,
    SUM(g.n * g.v) / (s.nn - s.gg) AS den
  FROM s JOIN g ON g.feature_name = s.feature_name AND g.n > 0
  GROUP BY s.feature_name, s.nn, s.gg, s.grand
), names AS (
  SELECT 'age' AS feature_name
  UNION ALL
  SELECT 'tenure_months' AS feature_name
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_name
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_name
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_name
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_name
  UNION ALL
  SELECT 'loan_exposure' AS feature_name
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_name
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_name
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_name
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_name
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_name
  UNION ALL
  SELECT 'salary_flag' AS feature_name
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_name
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_name
  UNION ALL
  SELECT 'days_since_last_login' AS feature_name
  UNION ALL
  SELECT 'complaints_cnt_12m' AS feature_name
  UNION ALL
  SELECT 'income_est' AS feature_name
  UNION ALL
  SELECT 'ratio_metric' AS feature_name
  UNION ALL
  SELECT 'constant_flag' AS feature_name
  UNION ALL
  SELECT 'legacy_code' AS feature_name
  UNION ALL
  SELECT 'ext_score' AS feature_name
)
SELECT names.feature_name,
  CASE WHEN t.gg IS NULL OR t.gg < 2 OR t.nn <= t.gg OR t.den = 0 THEN 0.0 ELSE t.num / t.den END AS f
FROM names LEFT JOIN t ON names.feature_name = t.feature_name
