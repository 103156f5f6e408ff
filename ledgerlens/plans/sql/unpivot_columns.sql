WITH p AS (
  SELECT holder_id, reference_date, target,
    CAST(age AS DOUBLE) AS age,
    CAST(tenure_months AS DOUBLE) AS tenure_months,
    CAST(bal_sight_avg_3m AS DOUBLE) AS bal_sight_avg_3m,
    CAST(bal_time_avg_3m AS DOUBLE) AS bal_time_avg_3m,
    CAST(bal_securities_avg_3m AS DOUBLE) AS bal_securities_avg_3m,
    CAST(bal_managed_avg_3m AS DOUBLE) AS bal_managed_avg_3m,
    CAST(loan_exposure AS DOUBLE) AS loan_exposure,
    CAST(mov_in_sum_3m AS DOUBLE) AS mov_in_sum_3m,
    CAST(mov_out_sum_3m AS DOUBLE) AS mov_out_sum_3m,
    CAST(mov_cnt_3m AS DOUBLE) AS mov_cnt_3m,
    CAST(pos_cnt_1m AS DOUBLE) AS pos_cnt_1m,
    CAST(atm_cnt_1m AS DOUBLE) AS atm_cnt_1m,
    CAST(salary_flag AS DOUBLE) AS salary_flag,
    CAST(card_spend_mean_6m AS DOUBLE) AS card_spend_mean_6m,
    CAST(util_ratio_1y AS DOUBLE) AS util_ratio_1y,
    CAST(days_since_last_login AS DOUBLE) AS days_since_last_login,
    CAST(complaints_cnt_12m AS DOUBLE) AS complaints_cnt_12m,
    CAST(income_est AS DOUBLE) AS income_est,
    CAST(ratio_metric AS DOUBLE) AS ratio_metric,
    CAST(constant_flag AS DOUBLE) AS constant_flag,
    CAST(legacy_code AS DOUBLE) AS legacy_code,
    CAST(ext_score AS DOUBLE) AS ext_score
  FROM feature_panel
)
SELECT holder_id, reference_date, target, feature_name, feature_value
FROM p UNPIVOT INCLUDE NULLS (feature_value FOR feature_name IN (age, tenure_months, bal_sight_avg_3m, bal_time_avg_3m, bal_securities_avg_3m, bal_managed_avg_3m, loan_exposure, mov_in_sum_3m, mov_out_sum_3m, mov_cnt_3m, pos_cnt_1m, atm_cnt_1m, salary_flag, card_spend_mean_6m, util_ratio_1y, days_since_last_login, complaints_cnt_12m, income_est, ratio_metric, constant_flag, legacy_code, ext_score))
