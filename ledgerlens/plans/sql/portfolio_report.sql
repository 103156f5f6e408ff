WITH stock AS (
  SELECT DISTINCT * FROM balance_snapshots
  QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY holder_id, snapshot_date, prod_l3_code)
), s AS (
  SELECT * FROM stock WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM stock)
), f AS (
  SELECT * FROM flow_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM flow_snapshots)
), funding AS (
  SELECT holder_id,
    SUM(balance) AS stock_funding,
    SUM(CASE WHEN prod_l2_code = '10' THEN balance ELSE 0 END) AS stock_deposits,
    SUM(CASE WHEN prod_l2_code = '20' THEN balance ELSE 0 END) AS stock_securities,
    SUM(CASE WHEN prod_l2_code = '25' THEN balance ELSE 0 END) AS stock_managed,
    SUM(balance_prev_year_end) AS stock_funding_ly,
    SUM(CASE WHEN prod_l2_code = '10' THEN balance_prev_year_end ELSE 0 END) AS stock_deposits_ly,
    SUM(CASE WHEN prod_l2_code = '20' THEN balance_prev_year_end ELSE 0 END) AS stock_securities_ly,
    SUM(CASE WHEN prod_l2_code = '25' THEN balance_prev_year_end ELSE 0 END) AS stock_managed_ly,
    MAX(snapshot_date) AS s_date
  FROM s WHERE prod_l2_code IN ('10', '20', '25') GROUP BY holder_id
), lending AS (
  SELECT holder_id, SUM(balance) AS stock_lending, SUM(balance_prev_year_end) AS stock_lending_ly,
    MAX(snapshot_date) AS l_date
  FROM s WHERE prod_l2_code IN ('30', '31', '36', '37', '38') GROUP BY holder_id
), flow AS (
  SELECT holder_id,
    SUM(ytd_flow) AS flow_funding,
    SUM(CASE WHEN prod_l2_code = '10' THEN ytd_flow ELSE 0 END) AS flow_deposits,
    SUM(CASE WHEN prod_l2_code = '20' THEN ytd_flow ELSE 0 END) AS flow_securities,
    SUM(CASE WHEN prod_l2_code = '25' THEN ytd_flow ELSE 0 END) AS flow_managed,
    SUM(CASE WHEN prod_l2_code = '25' AND booked_flag = 'S' THEN ytd_flow ELSE 0 END) AS flow_managed_booked,
    MAX(snapshot_date) AS f_date
  FROM f WHERE prod_l2_code IN ('10', '20', '25') GROUP BY holder_id
)
SELECT COALESCE(funding.holder_id, lending.holder_id, flow.holder_id) AS holder_id,
  CAST(stock_funding AS DECIMAL(26,2)) AS stock_funding, CAST(stock_deposits AS DECIMAL(26,2)) AS stock_deposits,
  CAST(stock_securities AS DECIMAL(26,2)) AS stock_securities, CAST(stock_managed AS DECIMAL(26,2)) AS stock_managed,
  CAST(stock_funding_ly AS DECIMAL(26,2)) AS stock_funding_ly, CAST(stock_deposits_ly AS DECIMAL(26,2)) AS stock_deposits_ly,
  CAST(stock_securities_ly AS DECIMAL(26,2)) AS stock_securities_ly, CAST(stock_managed_ly AS DECIMAL(26,2)) AS stock_managed_ly,
  CAST(stock_lending AS DECIMAL(26,2)) AS stock_lending, CAST(stock_lending_ly AS DECIMAL(26,2)) AS stock_lending_ly,
  CAST(flow_funding AS DECIMAL(26,2)) AS flow_funding, CAST(flow_deposits AS DECIMAL(26,2)) AS flow_deposits,
  CAST(flow_securities AS DECIMAL(26,2)) AS flow_securities, CAST(flow_managed AS DECIMAL(26,2)) AS flow_managed,
  CAST(flow_managed_booked AS DECIMAL(26,2)) AS flow_managed_booked,
  COALESCE(f_date, s_date, l_date) AS report_date
FROM funding
FULL OUTER JOIN lending ON funding.holder_id = lending.holder_id
FULL OUTER JOIN flow ON COALESCE(funding.holder_id, lending.holder_id) = flow.holder_id
