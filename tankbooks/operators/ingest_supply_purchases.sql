WITH rates AS (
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
)
SELECT row_id, store_id, purchase_date, sku, qty, cost_ves, rate, cost_usd FROM pt
