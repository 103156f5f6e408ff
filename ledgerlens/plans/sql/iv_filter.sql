WITH p AS (
  SELECT target,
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
), l AS (
  SELECT varname, x, target FROM p UNPIVOT (x FOR varname IN (age, tenure_months, bal_sight_avg_3m, bal_time_avg_3m, bal_securities_avg_3m, bal_managed_avg_3m, loan_exposure, mov_in_sum_3m, mov_out_sum_3m, mov_cnt_3m, pos_cnt_1m, atm_cnt_1m, salary_flag, card_spend_mean_6m, util_ratio_1y, days_since_last_login, complaints_cnt_12m, income_est, ratio_metric, constant_flag, legacy_code, ext_score))
), s AS (
  SELECT varname, x, row_number() OVER (PARTITION BY varname ORDER BY x) - 1 AS idx,
         COUNT(*) OVER (PARTITION BY varname) AS n
  FROM l
), c AS (
  SELECT DISTINCT s.varname, s.x AS cut FROM s, range(1, 5) AS r(i) WHERE s.idx = (r.i * (s.n - 1)) // 5
), b AS (
  SELECT l.varname, l.x, l.target,
    (SELECT COUNT(*) FROM c WHERE c.varname = l.varname AND c.cut <= l.x) AS bin
  FROM l
), g AS (
  SELECT varname, bin, MIN(x) AS start, MAX(x) AS "end", COUNT(*) AS cnt, SUM(target) AS ev
  FROM b GROUP BY varname, bin
), t AS (
  SELECT *, SUM(cnt) OVER (PARTITION BY varname) AS n, SUM(ev) OVER (PARTITION BY varname) AS e,
    SUM(cnt - ev) OVER (PARTITION BY varname) AS ne
  FROM g
), d AS (
  SELECT *, CASE WHEN e = 0 THEN NULL ELSE ev / e END AS dist_event,
    CASE WHEN ne = 0 THEN NULL ELSE (cnt - ev) / ne END AS dist_nonevent
  FROM t
), w AS (
  SELECT *, CASE WHEN dist_event IS NULL OR dist_nonevent IS NULL OR dist_event = 0 OR dist_nonevent = 0 THEN 0.0
                 ELSE LN(dist_event / dist_nonevent) END AS woe
  FROM d
), v AS (
  SELECT *, ROUND((dist_event - dist_nonevent) * woe, 4) AS iv_grp FROM w
)
SELECT DISTINCT varname AS feature_name, iv FROM (
  SELECT varname, SUM(iv_grp) OVER (PARTITION BY varname) AS iv FROM v
) WHERE iv > 0.01
