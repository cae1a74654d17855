WITH jt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS sale_date, sale_time, seller, details,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS amount, currency, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate,
           method, reference, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres, status
    FROM (SELECT DISTINCT * FROM journal)
),
j AS (SELECT q.request_id, q.row_id, q.kind, q.reason, q.requested_at, q.store_id, t.row_id IS NULL AS missing, t.sale_date, t.status,
              NOT coalesce(contains(lower(t.status), 'anulada'), false) AS live0,
              coalesce(upper(regexp_replace(t.status, '^\s+|\s+$', '', 'g')) = 'PENDIENTE', false) AS pending0
       FROM status_requests q LEFT JOIN jt t ON t.row_id = q.row_id),
firsts AS (SELECT row_id,
                  min((requested_at, request_id)) FILTER (WHERE kind = 'void' AND live0 AND sale_date IS NOT NULL
                       AND sale_date >= requested_at::DATE - 2 AND NOT (coalesce(regexp_replace(reason, '^\s+|\s+$', '', 'g'), '') = '')) AS v,
                  min((requested_at, request_id)) FILTER (WHERE kind = 'deliver') AS d
           FROM j GROUP BY row_id),
r AS (SELECT j.*, (requested_at, request_id) AS o, f.v, f.d, NOT live0 OR coalesce((requested_at, request_id) > f.v, false) AS void_by_then
      FROM j JOIN firsts f USING (row_id))
SELECT request_id, store_id, row_id, kind,
       CASE WHEN missing THEN 'unknown_row'
            WHEN kind = 'void' AND void_by_then THEN 'already_void'
            WHEN kind = 'void' AND coalesce(sale_date < requested_at::DATE - 2, true) THEN 'too_old'
            WHEN kind = 'void' THEN 'no_reason'
            WHEN void_by_then THEN 'not_live' ELSE 'not_pending' END AS error
FROM r WHERE kind IN ('void', 'deliver') AND (missing OR NOT coalesce(CASE WHEN kind = 'void' THEN o = v
    ELSE pending0 AND o = d AND (v IS NULL OR o < v) END, false))
