WITH jt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS sale_date, sale_time, seller, details,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS amount, currency, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate,
           method, reference, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres, status
    FROM (SELECT DISTINCT * FROM journal)
),
live AS (SELECT * FROM jt WHERE NOT coalesce(contains(lower(status), 'anulada'), false)),
m AS (SELECT store_id, sale_date AS day, b.bucket,
             CASE b.bucket WHEN 'mobile' THEN coalesce(contains(lower(method), 'móvil') OR contains(lower(method), 'movil'), false) WHEN 'cash' THEN coalesce(contains(lower(method), 'efectivo') OR contains(lower(method), 'bs'), false)
                           WHEN 'card' THEN coalesce(contains(lower(method), 'punto'), false) ELSE coalesce(contains(lower(method), 'divisa') OR contains(lower(method), '$'), false) END AS hit,
             amount, NOT coalesce(contains(lower(details), 'vuelto'), false) AS counts
      FROM live, (VALUES ('mobile'), ('cash'), ('card'), ('foreign')) b(bucket) WHERE sale_date IS NOT NULL)
SELECT store_id, day, bucket, coalesce(sum(amount) FILTER (WHERE hit), 0)::DECIMAL(28,4) AS amount,
       count(*) FILTER (WHERE hit AND counts)::BIGINT AS n FROM m GROUP BY store_id, day, bucket
