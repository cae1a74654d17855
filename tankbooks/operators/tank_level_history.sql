WITH jt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS sale_date, sale_time, seller, details,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS amount, currency, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate,
           method, reference, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres, status
    FROM (SELECT DISTINCT * FROM journal)
),
lt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(entry_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(entry_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS entry_date, entry_time, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(cost_ves, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(cost_ves, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS cost_ves, concept, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate
    FROM tank_ledger
),
m AS (SELECT store_id, entry_date AS day, coalesce(litres, 0) AS i, 0 AS o FROM lt
      UNION ALL SELECT store_id, sale_date, 0, coalesce(litres, 0) FROM jt
      WHERE NOT coalesce(contains(lower(status), 'pendiente') OR contains(lower(status), 'anulada'), false)),
d AS (SELECT store_id, day, sum(i) AS litres_in, sum(o) AS litres_out FROM m WHERE day IS NOT NULL GROUP BY ALL)
SELECT store_id, day, litres_in, litres_out,
       (SELECT sum(i - o) FROM m WHERE m.store_id = d.store_id AND (m.day IS NULL OR m.day <= d.day)) AS level
FROM d
