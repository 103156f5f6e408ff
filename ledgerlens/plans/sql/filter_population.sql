SELECT * FROM movements
WHERE COALESCE(category IN ('POS_PAYMENT', 'DIRECT_DEBIT') AND amount <= -100, FALSE)
   OR COALESCE(channel IS NULL AND currency = 'EUR', FALSE)
