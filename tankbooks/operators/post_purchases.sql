WITH rates AS (
    SELECT store_id,
           greatest(coalesce(max_by(v, row_id) FILTER (WHERE v IS NOT NULL AND k = 'TASA_DIA'), 60.0), 1.0) AS rate
    FROM (SELECT store_id, row_id, regexp_replace(key, '^\s+|\s+$', '', 'g') AS k,
                 CASE WHEN regexp_full_match(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                      THEN CAST(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS v
          FROM shop_settings)
    GROUP BY store_id
),
fr AS (SELECT f.*, coalesce(r.rate, 60.0) AS r FROM form_entries f LEFT JOIN rates r USING (store_id)),
c0 AS (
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
st AS (SELECT DISTINCT store_id, sku FROM cat WHERE tracks_stock)
SELECT entry_id, fr.store_id, ts::DATE AS purchase_date, strftime(ts, '%H:%M:%S') AS purchase_time, fr.sku, qty,
       (CASE WHEN currency = 'USD' THEN CAST(amount AS DOUBLE) * r ELSE CAST(amount AS DOUBLE) END)::DECIMAL(18,4) AS cost_ves, r AS rate
FROM fr JOIN st ON st.store_id = fr.store_id AND st.sku = fr.sku WHERE kind = 'purchase' AND qty >= 1 AND amount >= 0
