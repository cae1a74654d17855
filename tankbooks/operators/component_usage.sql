WITH jt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS sale_date, sale_time, seller, details,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS amount, currency, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate,
           method, reference, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres, status
    FROM (SELECT DISTINCT * FROM journal)
),
live AS (SELECT * FROM jt WHERE NOT coalesce(contains(lower(status), 'anulada'), false)),
toks AS (
    SELECT row_id, store_id, sale_date, (u.pos - 1)::INTEGER AS pos, u.tok
    FROM live, LATERAL (SELECT unnest(string_split(details, ', ')) AS tok,
                               generate_subscripts(string_split(details, ', '), 1) AS pos) u
    WHERE details IS NOT NULL
),
items AS (
    SELECT row_id, pos, store_id, sale_date,
           TRY_CAST(regexp_replace(substr(tok, 1, position('x ' IN tok) - 1), '^\s+|\s+$', '', 'g') AS BIGINT) AS qty,
           regexp_replace(substr(tok, position('x ' IN tok) + 2), '^\s+|\s+$', '', 'g') AS name,
           CASE WHEN position('x ' IN regexp_replace(tok, '^\s+|\s+$', '', 'g')) > 0
                THEN substr(regexp_replace(tok, '^\s+|\s+$', '', 'g'), position('x ' IN regexp_replace(tok, '^\s+|\s+$', '', 'g')) + 2) END AS raw_name
    FROM toks
    WHERE contains(tok, 'x ') AND NOT contains(tok, 'Vuelto') AND NOT contains(tok, 'Cliente:')
      AND regexp_full_match(substr(tok, 1, position('x ' IN tok) - 1), '\s*[+-]?[0-9]+\s*')
),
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
matched AS (SELECT i.row_id, i.pos, i.store_id, i.raw_name AS name, c.sku, i.qty FROM items i JOIN cat c ON c.store_id = i.store_id AND c.name = i.raw_name),
caps AS (SELECT store_id, max_by(sku, position) FILTER (WHERE coalesce(contains(lower(name), 'tapa'), false)) AS sku FROM cat GROUP BY store_id),
usage AS (SELECT m.store_id, c.sku, sum(m.qty)::BIGINT AS units FROM matched m JOIN caps c ON c.store_id = m.store_id AND c.sku IS NOT NULL
          WHERE coalesce(contains(lower(m.name), 'botellón'), false) AND NOT coalesce(contains(lower(m.name), 'recarga'), false) GROUP BY m.store_id, c.sku)
SELECT store_id, sku, units FROM usage
