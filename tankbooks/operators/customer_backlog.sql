WITH jt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS sale_date, sale_time, seller, details,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS amount, currency, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate,
           method, reference, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres, status
    FROM (SELECT DISTINCT * FROM journal)
),
live AS (SELECT * FROM jt WHERE NOT coalesce(contains(lower(status), 'anulada'), false)),
o AS (SELECT store_id, substr(details, position('(Cliente: ' IN details) + 10) AS rest, litres, sale_date FROM live
      WHERE upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'PENDIENTE' AND contains(details, '(Cliente: '))
SELECT store_id, upper(regexp_replace(CASE WHEN contains(rest, ')') THEN regexp_extract(rest, '(?s)^(.*)[)]', 1) ELSE rest END, '^\s+|\s+$', '', 'g')) AS customer,
       count(*) AS orders, coalesce(sum(litres), 0)::DECIMAL(28,4) AS litres, min(sale_date) AS oldest
FROM o GROUP BY ALL
