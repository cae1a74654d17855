WITH jt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS sale_date, sale_time, seller, details,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS amount, currency, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate,
           method, reference, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres, status
    FROM (SELECT DISTINCT * FROM journal)
),
live AS (SELECT * FROM jt WHERE NOT coalesce(contains(lower(status), 'anulada'), false)),
one AS (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM live GROUP BY ALL)
SELECT min(row_id) AS first_row_id, store_id, sale_date, sale_time, seller, count(*) AS lines,
       coalesce(sum(amount) FILTER (WHERE coalesce(contains(lower(method), 'divisa') OR contains(lower(method), '$'), false)), 0)::DECIMAL(28,4) AS paid_usd,
       coalesce(sum(amount) FILTER (WHERE NOT coalesce(contains(lower(method), 'divisa') OR contains(lower(method), '$'), false)), 0)::DECIMAL(28,4) AS paid_ves,
       coalesce(sum(litres), 0)::DECIMAL(28,4) AS litres,
       bool_or(coalesce(contains(lower(details), 'complemento mixto'), false)) AS is_split
FROM one GROUP BY store_id, sale_date, sale_time, seller
