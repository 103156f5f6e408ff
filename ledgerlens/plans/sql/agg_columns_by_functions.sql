SELECT segment,
  SUM(CAST(bal_sight_avg_3m AS DOUBLE)) AS bal_sight_avg_3m_sum, CAST(COUNT(bal_sight_avg_3m) AS BIGINT) AS bal_sight_avg_3m_count,
  AVG(CAST(bal_sight_avg_3m AS DOUBLE)) AS bal_sight_avg_3m_mean, MIN(bal_sight_avg_3m) AS bal_sight_avg_3m_min, MAX(bal_sight_avg_3m) AS bal_sight_avg_3m_max,
  SUM(CAST(loan_exposure AS DOUBLE)) AS loan_exposure_sum, CAST(COUNT(loan_exposure) AS BIGINT) AS loan_exposure_count,
  AVG(CAST(loan_exposure AS DOUBLE)) AS loan_exposure_mean, MIN(loan_exposure) AS loan_exposure_min, MAX(loan_exposure) AS loan_exposure_max,
  CAST(SUM(mov_cnt_3m) AS BIGINT) AS mov_cnt_3m_sum, CAST(COUNT(mov_cnt_3m) AS BIGINT) AS mov_cnt_3m_count,
  AVG(mov_cnt_3m) AS mov_cnt_3m_mean, MIN(mov_cnt_3m) AS mov_cnt_3m_min, MAX(mov_cnt_3m) AS mov_cnt_3m_max
FROM feature_panel GROUP BY segment
