WITH jt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS sale_date, sale_time, seller, details,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS amount, currency, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate,
           method, reference, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres, status
    FROM (SELECT DISTINCT * FROM journal)
),
live AS (SELECT * FROM jt WHERE NOT coalesce(contains(lower(status), 'anulada'), false)),
c AS (SELECT store_id, day, max_by(struct_pack(cash_ves, cash_usd, card_ves), count_id) AS v FROM cash_counts GROUP BY store_id, day),
e AS (SELECT store_id, sale_date AS day,
             coalesce(sum(amount) FILTER (WHERE coalesce(contains(lower(method), 'efectivo') OR contains(lower(method), 'bs'), false)), 0) AS cash,
             coalesce(sum(amount) FILTER (WHERE coalesce(contains(lower(method), 'divisa') OR contains(lower(method), '$'), false)), 0) AS foreign_,
             coalesce(sum(amount) FILTER (WHERE coalesce(contains(lower(method), 'punto'), false)), 0) AS card
      FROM live WHERE sale_date IS NOT NULL GROUP BY store_id, sale_date),
x AS (SELECT c.store_id, c.day, 'cash' AS tender, coalesce(e.cash, 0)::DECIMAL(28,4) AS expected, c.v.cash_ves::DECIMAL(18,4) AS counted FROM c LEFT JOIN e USING (store_id, day)
      UNION ALL SELECT c.store_id, c.day, 'foreign', coalesce(e.foreign_, 0)::DECIMAL(28,4), c.v.cash_usd::DECIMAL(18,4) FROM c LEFT JOIN e USING (store_id, day)
      UNION ALL SELECT c.store_id, c.day, 'card', coalesce(e.card, 0)::DECIMAL(28,4), c.v.card_ves::DECIMAL(18,4) FROM c LEFT JOIN e USING (store_id, day))
SELECT store_id, day, tender, expected, counted, (counted - expected)::DECIMAL(28,4) AS diff,
       CASE WHEN counted = expected THEN 'balanced' WHEN counted > expected THEN 'over' ELSE 'short' END AS verdict FROM x
