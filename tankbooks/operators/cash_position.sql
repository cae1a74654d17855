WITH jt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS sale_date, sale_time, seller, details,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS amount, currency, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate,
           method, reference, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres, status
    FROM (SELECT DISTINCT * FROM journal)
),
live AS (SELECT * FROM jt WHERE NOT coalesce(contains(lower(status), 'anulada'), false)),
lt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(entry_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(entry_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS entry_date, entry_time, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(cost_ves, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(cost_ves, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS cost_ves, concept, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate
    FROM tank_ledger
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
pt0 AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(purchase_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(purchase_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS purchase_date, regexp_replace(sku, '^\s+|\s+$', '', 'g') AS sku,
           CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS BIGINT) END AS qty,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(cost_ves, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(cost_ves, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS cost_ves, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate
    FROM supply_purchases
),
pt AS (
    SELECT p.*, CAST(p.cost_ves AS DOUBLE) / (CASE WHEN p.rate IS NULL THEN coalesce(r.rate, 60.0)
                                               WHEN p.rate = 0 THEN 1.0 ELSE CAST(p.rate AS DOUBLE) END) AS cost_usd
    FROM pt0 p LEFT JOIN rates r USING (store_id)
),
stores AS (SELECT store_id FROM journal UNION SELECT store_id FROM tank_ledger UNION SELECT store_id FROM supply_purchases),
s AS (SELECT store_id, sum(amount) FILTER (WHERE coalesce(contains(lower(method), 'divisa') OR contains(lower(method), '$'), false)) AS usd, sum(amount) FILTER (WHERE NOT coalesce(contains(lower(method), 'divisa') OR contains(lower(method), '$'), false)) AS ves, count(*) AS n
      FROM live GROUP BY store_id),
l AS (SELECT store_id, sum(cost_ves) FILTER (WHERE NOT coalesce(contains(lower(concept), 'depósito'), false)) AS outv FROM lt GROUP BY store_id),
p AS (SELECT store_id, sum(cost_usd) AS sup FROM pt GROUP BY store_id),
f AS (SELECT st.store_id, coalesce(s.n, 0) AS n,
             CAST(coalesce(s.usd, 0) AS DOUBLE) + CAST(coalesce(s.ves, 0) AS DOUBLE) / coalesce(r.rate, 60.0) AS revenue_usd,
             CAST(coalesce(l.outv, 0) AS DOUBLE) / coalesce(r.rate, 60.0) AS outflow_usd,
             coalesce(p.sup, 0.0) AS supplies_usd
      FROM stores st LEFT JOIN s USING (store_id) LEFT JOIN l USING (store_id) LEFT JOIN p USING (store_id) LEFT JOIN rates r USING (store_id)),
cp AS (SELECT store_id, revenue_usd, outflow_usd, supplies_usd,
              CASE WHEN n > 0 THEN revenue_usd - outflow_usd - supplies_usd ELSE 0.0 END AS cash_usd FROM f)
SELECT * FROM cp
