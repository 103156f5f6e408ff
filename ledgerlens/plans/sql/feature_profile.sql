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
), s AS (
  SELECT 'age' AS feature_name, COUNT(DISTINCT age) AS count_distinct,
    COUNT(*) FILTER (WHERE age % 1 <> 0) AS only_integer, stddev_samp(age) AS value_std,
    COUNT(*) FILTER (WHERE age IS NULL) AS null_value_count, COUNT(age) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN age IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT age) AS d FROM p WHERE age IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'tenure_months' AS feature_name, COUNT(DISTINCT tenure_months) AS count_distinct,
    COUNT(*) FILTER (WHERE tenure_months % 1 <> 0) AS only_integer, stddev_samp(tenure_months) AS value_std,
    COUNT(*) FILTER (WHERE tenure_months IS NULL) AS null_value_count, COUNT(tenure_months) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN tenure_months IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT tenure_months) AS d FROM p WHERE tenure_months IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'bal_sight_avg_3m' AS feature_name, COUNT(DISTINCT bal_sight_avg_3m) AS count_distinct,
    COUNT(*) FILTER (WHERE bal_sight_avg_3m % 1 <> 0) AS only_integer, stddev_samp(bal_sight_avg_3m) AS value_std,
    COUNT(*) FILTER (WHERE bal_sight_avg_3m IS NULL) AS null_value_count, COUNT(bal_sight_avg_3m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN bal_sight_avg_3m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT bal_sight_avg_3m) AS d FROM p WHERE bal_sight_avg_3m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'bal_time_avg_3m' AS feature_name, COUNT(DISTINCT bal_time_avg_3m) AS count_distinct,
    COUNT(*) FILTER (WHERE bal_time_avg_3m % 1 <> 0) AS only_integer, stddev_samp(bal_time_avg_3m) AS value_std,
    COUNT(*) FILTER (WHERE bal_time_avg_3m IS NULL) AS null_value_count, COUNT(bal_time_avg_3m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN bal_time_avg_3m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT bal_time_avg_3m) AS d FROM p WHERE bal_time_avg_3m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'bal_securities_avg_3m' AS feature_name, COUNT(DISTINCT bal_securities_avg_3m) AS count_distinct,
    COUNT(*) FILTER (WHERE bal_securities_avg_3m % 1 <> 0) AS only_integer, stddev_samp(bal_securities_avg_3m) AS value_std,
    COUNT(*) FILTER (WHERE bal_securities_avg_3m IS NULL) AS null_value_count, COUNT(bal_securities_avg_3m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN bal_securities_avg_3m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT bal_securities_avg_3m) AS d FROM p WHERE bal_securities_avg_3m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'bal_managed_avg_3m' AS feature_name, COUNT(DISTINCT bal_managed_avg_3m) AS count_distinct,
    COUNT(*) FILTER (WHERE bal_managed_avg_3m % 1 <> 0) AS only_integer, stddev_samp(bal_managed_avg_3m) AS value_std,
    COUNT(*) FILTER (WHERE bal_managed_avg_3m IS NULL) AS null_value_count, COUNT(bal_managed_avg_3m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN bal_managed_avg_3m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT bal_managed_avg_3m) AS d FROM p WHERE bal_managed_avg_3m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'loan_exposure' AS feature_name, COUNT(DISTINCT loan_exposure) AS count_distinct,
    COUNT(*) FILTER (WHERE loan_exposure % 1 <> 0) AS only_integer, stddev_samp(loan_exposure) AS value_std,
    COUNT(*) FILTER (WHERE loan_exposure IS NULL) AS null_value_count, COUNT(loan_exposure) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN loan_exposure IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT loan_exposure) AS d FROM p WHERE loan_exposure IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'mov_in_sum_3m' AS feature_name, COUNT(DISTINCT mov_in_sum_3m) AS count_distinct,
    COUNT(*) FILTER (WHERE mov_in_sum_3m % 1 <> 0) AS only_integer, stddev_samp(mov_in_sum_3m) AS value_std,
    COUNT(*) FILTER (WHERE mov_in_sum_3m IS NULL) AS null_value_count, COUNT(mov_in_sum_3m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN mov_in_sum_3m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT mov_in_sum_3m) AS d FROM p WHERE mov_in_sum_3m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'mov_out_sum_3m' AS feature_name, COUNT(DISTINCT mov_out_sum_3m) AS count_distinct,
    COUNT(*) FILTER (WHERE mov_out_sum_3m % 1 <> 0) AS only_integer, stddev_samp(mov_out_sum_3m) AS value_std,
    COUNT(*) FILTER (WHERE mov_out_sum_3m IS NULL) AS null_value_count, COUNT(mov_out_sum_3m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN mov_out_sum_3m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT mov_out_sum_3m) AS d FROM p WHERE mov_out_sum_3m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'mov_cnt_3m' AS feature_name, COUNT(DISTINCT mov_cnt_3m) AS count_distinct,
    COUNT(*) FILTER (WHERE mov_cnt_3m % 1 <> 0) AS only_integer, stddev_samp(mov_cnt_3m) AS value_std,
    COUNT(*) FILTER (WHERE mov_cnt_3m IS NULL) AS null_value_count, COUNT(mov_cnt_3m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN mov_cnt_3m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT mov_cnt_3m) AS d FROM p WHERE mov_cnt_3m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'pos_cnt_1m' AS feature_name, COUNT(DISTINCT pos_cnt_1m) AS count_distinct,
    COUNT(*) FILTER (WHERE pos_cnt_1m % 1 <> 0) AS only_integer, stddev_samp(pos_cnt_1m) AS value_std,
    COUNT(*) FILTER (WHERE pos_cnt_1m IS NULL) AS null_value_count, COUNT(pos_cnt_1m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN pos_cnt_1m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT pos_cnt_1m) AS d FROM p WHERE pos_cnt_1m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'atm_cnt_1m' AS feature_name, COUNT(DISTINCT atm_cnt_1m) AS count_distinct,
    COUNT(*) FILTER (WHERE atm_cnt_1m % 1 <> 0) AS only_integer, stddev_samp(atm_cnt_1m) AS value_std,
    COUNT(*) FILTER (WHERE atm_cnt_1m IS NULL) AS null_value_count, COUNT(atm_cnt_1m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN atm_cnt_1m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT atm_cnt_1m) AS d FROM p WHERE atm_cnt_1m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'salary_flag' AS feature_name, COUNT(DISTINCT salary_flag) AS count_distinct,
    COUNT(*) FILTER (WHERE salary_flag % 1 <> 0) AS only_integer, stddev_samp(salary_flag) AS value_std,
    COUNT(*) FILTER (WHERE salary_flag IS NULL) AS null_value_count, COUNT(salary_flag) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN salary_flag IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT salary_flag) AS d FROM p WHERE salary_flag IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'card_spend_mean_6m' AS feature_name, COUNT(DISTINCT card_spend_mean_6m) AS count_distinct,
    COUNT(*) FILTER (WHERE card_spend_mean_6m % 1 <> 0) AS only_integer, stddev_samp(card_spend_mean_6m) AS value_std,
    COUNT(*) FILTER (WHERE card_spend_mean_6m IS NULL) AS null_value_count, COUNT(card_spend_mean_6m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN card_spend_mean_6m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT card_spend_mean_6m) AS d FROM p WHERE card_spend_mean_6m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'util_ratio_1y' AS feature_name, COUNT(DISTINCT util_ratio_1y) AS count_distinct,
    COUNT(*) FILTER (WHERE util_ratio_1y % 1 <> 0) AS only_integer, stddev_samp(util_ratio_1y) AS value_std,
    COUNT(*) FILTER (WHERE util_ratio_1y IS NULL) AS null_value_count, COUNT(util_ratio_1y) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN util_ratio_1y IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT util_ratio_1y) AS d FROM p WHERE util_ratio_1y IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'days_since_last_login' AS feature_name, COUNT(DISTINCT days_since_last_login) AS count_distinct,
    COUNT(*) FILTER (WHERE days_since_last_login % 1 <> 0) AS only_integer, stddev_samp(days_since_last_login) AS value_std,
    COUNT(*) FILTER (WHERE days_since_last_login IS NULL) AS null_value_count, COUNT(days_since_last_login) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN days_since_last_login IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT days_since_last_login) AS d FROM p WHERE days_since_last_login IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'complaints_cnt_12m' AS feature_name, COUNT(DISTINCT complaints_cnt_12m) AS count_distinct,
    COUNT(*) FILTER (WHERE complaints_cnt_12m % 1 <> 0) AS only_integer, stddev_samp(complaints_cnt_12m) AS value_std,
    COUNT(*) FILTER (WHERE complaints_cnt_12m IS NULL) AS null_value_count, COUNT(complaints_cnt_12m) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN complaints_cnt_12m IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT complaints_cnt_12m) AS d FROM p WHERE complaints_cnt_12m IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'income_est' AS feature_name, COUNT(DISTINCT income_est) AS count_distinct,
    COUNT(*) FILTER (WHERE income_est % 1 <> 0) AS only_integer, stddev_samp(income_est) AS value_std,
    COUNT(*) FILTER (WHERE income_est IS NULL) AS null_value_count, COUNT(income_est) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN income_est IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT income_est) AS d FROM p WHERE income_est IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'ratio_metric' AS feature_name, COUNT(DISTINCT ratio_metric) AS count_distinct,
    COUNT(*) FILTER (WHERE ratio_metric % 1 <> 0) AS only_integer, stddev_samp(ratio_metric) AS value_std,
    COUNT(*) FILTER (WHERE ratio_metric IS NULL) AS null_value_count, COUNT(ratio_metric) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN ratio_metric IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT ratio_metric) AS d FROM p WHERE ratio_metric IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'constant_flag' AS feature_name, COUNT(DISTINCT constant_flag) AS count_distinct,
    COUNT(*) FILTER (WHERE constant_flag % 1 <> 0) AS only_integer, stddev_samp(constant_flag) AS value_std,
    COUNT(*) FILTER (WHERE constant_flag IS NULL) AS null_value_count, COUNT(constant_flag) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN constant_flag IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT constant_flag) AS d FROM p WHERE constant_flag IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'legacy_code' AS feature_name, COUNT(DISTINCT legacy_code) AS count_distinct,
    COUNT(*) FILTER (WHERE legacy_code % 1 <> 0) AS only_integer, stddev_samp(legacy_code) AS value_std,
    COUNT(*) FILTER (WHERE legacy_code IS NULL) AS null_value_count, COUNT(legacy_code) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN legacy_code IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT legacy_code) AS d FROM p WHERE legacy_code IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
  UNION ALL
  SELECT 'ext_score' AS feature_name, COUNT(DISTINCT ext_score) AS count_distinct,
    COUNT(*) FILTER (WHERE ext_score % 1 <> 0) AS only_integer, stddev_samp(ext_score) AS value_std,
    COUNT(*) FILTER (WHERE ext_score IS NULL) AS null_value_count, COUNT(ext_score) AS value_count, COUNT(*) AS total,
    COUNT(DISTINCT CASE WHEN ext_score IS NOT NULL THEN target END) AS classes,
    (SELECT MAX(d) FROM (SELECT COUNT(DISTINCT ext_score) AS d FROM p WHERE ext_score IS NOT NULL GROUP BY target)) AS max_in_class
  FROM p
)
SELECT feature_name, CAST(count_distinct AS BIGINT) AS count_distinct, CAST(only_integer AS BIGINT) AS only_integer,
  value_std, CAST(null_value_count AS BIGINT) AS null_value_count, CAST(value_count AS BIGINT) AS value_count,
  null_value_count / total AS percentage_null, count_distinct / total AS perc_distinct,
  CASE WHEN count_distinct / total < 0.025 AND only_integer = 0 THEN 'discrete' ELSE 'continuous' END AS distribution,
  CASE WHEN value_count / total >= 0.75 THEN 'few' ELSE 'many' END AS "null",
  NOT (null_value_count / total >= 0.95 OR count_distinct <= 1 OR classes <= 1 OR COALESCE(max_in_class, 0) <= 1) AS keep
FROM s
