WITH d AS (SELECT DISTINCT * FROM journal)
SELECT store_id, min(row_id) AS first_row_id, count(*)::BIGINT AS copies
FROM d GROUP BY store_id, sale_date, sale_time, seller, details, amount, currency, rate, method, reference, litres, status
HAVING count(*) >= 2
