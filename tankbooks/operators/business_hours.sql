WITH jt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS sale_date, sale_time, seller, details,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS amount, currency, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate,
           method, reference, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres, status
    FROM (SELECT DISTINCT * FROM journal)
),
live AS (SELECT * FROM jt WHERE NOT coalesce(contains(lower(status), 'anulada'), false)),
bh0 AS (SELECT row_id, store_id, sale_date, regexp_extract(regexp_replace(sale_time, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', ['h', 'm', 'x', 's']) AS t
        FROM live WHERE sale_date IS NOT NULL AND regexp_full_match(regexp_replace(sale_time, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')),
bh1 AS (SELECT row_id, store_id, sale_date, CAST(t.h AS INTEGER) AS hh, CAST(t.m AS INTEGER) AS mm, CAST(coalesce(nullif(t.s, ''), '0') AS INTEGER) AS ss FROM bh0),
bh AS (SELECT row_id, store_id, (sale_date + make_time(hh, mm, ss))::TIMESTAMP AS ts, hh AS hour,
              ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(sale_date)] AS weekday
       FROM bh1 WHERE hh BETWEEN 9 AND 21 AND mm <= 59 AND ss <= 59)
SELECT row_id, store_id, ts, hour, weekday FROM bh
