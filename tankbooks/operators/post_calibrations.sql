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
lvl AS (
    SELECT s.store_id, coalesce(i.v, 0)::DECIMAL(28,4) AS litres_in, coalesce(o.v, 0)::DECIMAL(28,4) AS litres_out
    FROM (SELECT store_id FROM jt UNION SELECT store_id FROM lt) s
    LEFT JOIN (SELECT store_id, sum(litres) AS v FROM lt GROUP BY store_id) i USING (store_id)
    LEFT JOIN (SELECT store_id, sum(litres) AS v FROM jt WHERE NOT coalesce(contains(lower(status), 'pendiente') OR contains(lower(status), 'anulada'), false) GROUP BY store_id) o USING (store_id)
),
rates AS (
    SELECT store_id,
           greatest(coalesce(max_by(v, row_id) FILTER (WHERE v IS NOT NULL AND k = 'TASA_DIA'), 60.0), 1.0) AS rate
    FROM (SELECT store_id, row_id, regexp_replace(key, '^\s+|\s+$', '', 'g') AS k,
                 CASE WHEN regexp_full_match(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                      THEN CAST(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS v
          FROM shop_settings)
    GROUP BY store_id
),
fr AS (SELECT f.*, coalesce(r.rate, 60.0) AS r FROM form_entries f LEFT JOIN rates r USING (store_id)),
rd AS (SELECT entry_id, store_id, ts, measured, r,
              lag(measured) OVER (PARTITION BY store_id ORDER BY ts, entry_id) AS prev FROM fr WHERE kind = 'reading' AND measured IS NOT NULL),
d AS (SELECT rd.*, (measured - coalesce(prev, (lvl.litres_in - lvl.litres_out), 0))::DECIMAL(18,4) AS delta FROM rd LEFT JOIN lvl USING (store_id))
SELECT entry_id, store_id, ts::DATE AS entry_date, strftime(ts, '%H:%M:%S') AS entry_time, delta AS litres, 0::DECIMAL(18,4) AS cost_ves,
       CASE WHEN delta > 0 THEN 'AJUSTE/CALIBRACIÓN: Sobrante detectado' ELSE 'MERMA/CALIBRACIÓN: Faltante de agua' END AS concept, r AS rate
FROM d WHERE delta <> 0
