SELECT holder_id, reference_date, bal_sight_avg_3m AS f_bal_sight_avg_3m, bal_time_avg_3m AS f_bal_time_avg_3m,
  bal_securities_avg_3m AS f_bal_securities_avg_3m, bal_managed_avg_3m AS f_bal_managed_avg_3m,
  mov_cnt_3m AS f_mov_cnt_3m, pos_cnt_1m AS f_pos_cnt_1m, atm_cnt_1m AS f_atm_cnt_1m,
  complaints_cnt_12m AS f_complaints_cnt_12m
FROM feature_panel
