WITH c0 AS (
    SELECT store_id, row_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
           CASE WHEN coalesce(regexp_replace(sku, '^\s+|\s+$', '', 'g'), '') = '' THEN regexp_replace(name, '^\s+|\s+$', '', 'g') ELSE regexp_replace(sku, '^\s+|\s+$', '', 'g') END AS sku,
           (CASE WHEN regexp_full_match(regexp_replace(replace(regexp_replace(price_ves, '^\s+|\s+$', '', 'g'), ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(regexp_replace(price_ves, '^\s+|\s+$', '', 'g'), ',', '.'), '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS price_ves,
           (CASE WHEN regexp_full_match(regexp_replace(replace(regexp_replace(litres, '^\s+|\s+$', '', 'g'), ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(regexp_replace(litres, '^\s+|\s+$', '', 'g'), ',', '.'), '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres,
           coalesce(regexp_replace(category, '^\s+|\s+$', '', 'g'), '') AS category, image,
           coalesce(upper(regexp_replace(tracks_stock, '^\s+|\s+$', '', 'g')) IN ('SI', 'SÍ', 'YES', 'TRUE'), false) AS tracks_stock
    FROM catalog
),
c1 AS (
    SELECT store_id, name, max_by(struct_pack(sku, price_ves, litres, category, image, tracks_stock), row_id) AS v,
           min(row_id) AS first_row
    FROM c0 WHERE name IS NOT NULL AND name <> '' GROUP BY store_id, name
),
cat AS (
    SELECT store_id, name, v.sku AS sku, v.price_ves AS price_ves, v.litres AS litres, v.category AS category,
           v.image AS image, v.tracks_stock AS tracks_stock,
           row_number() OVER (PARTITION BY store_id ORDER BY first_row)::BIGINT AS position
    FROM c1
),
caps AS (SELECT store_id, max_by(sku, position) FILTER (WHERE coalesce(contains(lower(name), 'tapa'), false)) AS sku FROM cat GROUP BY store_id),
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
skuc AS (SELECT store_id, sku, coalesce(sum(qty), 0)::BIGINT AS qty, coalesce(sum(cost_usd), 0.0) AS cost_usd,
                 CASE WHEN coalesce(sum(qty), 0) > 0 THEN coalesce(sum(cost_usd), 0.0) / sum(qty) ELSE 0.0 END AS unit_cost_usd
          FROM pt GROUP BY store_id, sku),
llc AS (
    SELECT s.store_id,
           CASE WHEN d.litres IS NOT NULL AND d.litres > 0
                THEN CAST(d.cost_ves AS DOUBLE) / (CASE WHEN d.rate > 0 THEN CAST(d.rate AS DOUBLE) ELSE coalesce(r.rate, 60.0) END) / CAST(d.litres AS DOUBLE)
                ELSE 0.0 END AS cost_per_litre_usd
    FROM (SELECT DISTINCT store_id FROM lt) s
    LEFT JOIN (SELECT store_id, max_by(struct_pack(cost_ves, rate, litres), struct_pack(a := entry_date IS NOT NULL, b := entry_date, c := row_id)) AS d0
               FROM lt WHERE NOT coalesce(contains(lower(concept), 'gasto/nómina') OR contains(lower(concept), 'depósito'), false) GROUP BY store_id) x ON x.store_id = s.store_id
    LEFT JOIN rates r ON r.store_id = s.store_id,
    LATERAL (SELECT x.d0.cost_ves AS cost_ves, x.d0.rate AS rate, x.d0.litres AS litres) d
),
puc AS (SELECT c.store_id, c.name,
        (CASE WHEN c.litres > 0 THEN CAST(c.litres AS DOUBLE) * coalesce(llc.cost_per_litre_usd, 0.0) ELSE 0.0 END)
        + (CASE WHEN coalesce(contains(lower(c.name), 'botellón'), false) AND NOT coalesce(contains(lower(c.name), 'recarga'), false) THEN coalesce(o.unit_cost_usd, 0.0) + coalesce(cc.unit_cost_usd, 0.0)
                WHEN coalesce(contains(lower(c.name), 'tapa'), false) THEN coalesce(o.unit_cost_usd, 0.0) ELSE 0.0 END) AS cost_usd
      FROM cat c LEFT JOIN skuc o ON o.store_id = c.store_id AND o.sku = c.sku
      LEFT JOIN caps cp ON cp.store_id = c.store_id
      LEFT JOIN skuc cc ON cc.store_id = c.store_id AND cc.sku = cp.sku
      LEFT JOIN llc ON llc.store_id = c.store_id)
SELECT c.store_id, c.name, p.cost_usd, CAST(c.price_ves AS DOUBLE) / coalesce(r.rate, 60.0) AS price_usd,
       p.cost_usd * 1.30 AS plus_30, p.cost_usd * 1.50 AS plus_50
FROM cat c LEFT JOIN puc p ON p.store_id = c.store_id AND p.name = c.name LEFT JOIN rates r ON r.store_id = c.store_id
