SELECT holder_id, MAX(salary_flag) AS salary_flag, MAX(constant_flag) AS constant_flag,
  SUM(CAST(bal_sight_avg_3m AS DOUBLE)) AS bal_sight_avg_3m, SUM(CAST(bal_time_avg_3m AS DOUBLE)) AS bal_time_avg_3m,
  SUM(CAST(bal_securities_avg_3m AS DOUBLE)) AS bal_securities_avg_3m, SUM(CAST(bal_managed_avg_3m AS DOUBLE)) AS bal_managed_avg_3m,
  SUM(CAST(mov_in_sum_3m AS DOUBLE)) AS mov_in_sum_3m, SUM(CAST(mov_out_sum_3m AS DOUBLE)) AS mov_out_sum_3m,
  CAST(SUM(mov_cnt_3m) AS BIGINT) AS mov_cnt_3m
FROM feature_panel GROUP BY holder_id
