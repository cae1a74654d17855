WITH jt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS sale_date, sale_time, seller, details,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS amount, currency, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate,
           method, reference, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres, status
    FROM (SELECT DISTINCT * FROM journal)
),
j AS (SELECT q.request_id, q.row_id, q.kind, q.reason, q.requested_at, t.store_id, t.sale_date, t.status,
              NOT coalesce(contains(lower(t.status), 'anulada'), false) AS live0,
              coalesce(upper(regexp_replace(t.status, '^\s+|\s+$', '', 'g')) = 'PENDIENTE', false) AS pending0
       FROM status_requests q JOIN jt t USING (row_id)),
firsts AS (SELECT row_id,
                  min((requested_at, request_id)) FILTER (WHERE kind = 'void' AND live0 AND sale_date IS NOT NULL
                       AND sale_date >= requested_at::DATE - 2 AND NOT (coalesce(regexp_replace(reason, '^\s+|\s+$', '', 'g'), '') = '')) AS v,
                  min((requested_at, request_id)) FILTER (WHERE kind = 'deliver') AS d
           FROM j GROUP BY row_id),
acc AS (SELECT j.*, (j.kind = 'void' AND (j.requested_at, j.request_id) = f.v) AS void_ok,
               (j.kind = 'deliver' AND j.pending0 AND (j.requested_at, j.request_id) = f.d
                AND (f.v IS NULL OR (j.requested_at, j.request_id) < f.v)) AS deliver_ok
        FROM j JOIN firsts f USING (row_id)),
per AS (SELECT row_id, any_value(store_id) AS store_id, any_value(status) AS old_status,
               arg_max(CASE WHEN void_ok THEN 'ANULADA: ' || reason ELSE 'Entregada' END, (requested_at, request_id)) AS new_status,
               count(*)::BIGINT AS accepted
        FROM acc WHERE void_ok OR deliver_ok GROUP BY row_id)
SELECT row_id, store_id, old_status, new_status, accepted FROM per WHERE old_status IS DISTINCT FROM new_status
