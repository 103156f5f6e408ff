WITH bands(band_id, lo, hi) AS (
  VALUES (1, 0.00, 9.99), (2, 10.00, 99.99), (3, 100.00, 999.99), (4, 1000.00, 9999.99),
         (5, 10000.00, 999999999999.99)
)
SELECT m.movement_id, m.amount, CAST(b.band_id AS INTEGER) AS band_id
FROM movements m LEFT JOIN bands b ON ABS(m.amount) BETWEEN b.lo AND b.hi
