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
caps AS (SELECT store_id, max_by(sku, position) FILTER (WHERE coalesce(contains(lower(name), 'tapa'), false)) AS sku FROM cat GROUP BY store_id)
SELECT store_id, sku FROM caps
