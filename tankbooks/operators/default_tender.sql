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
ln AS (
    SELECT l.ticket_id, t.store_id, t.deferred, l.name, l.qty, l.pending_qty,
           c.position, c.price_ves, c.litres AS unit_litres, c.name IS NOT NULL AS known
    FROM ticket_lines l JOIN tickets t USING (ticket_id)
    LEFT JOIN cat c ON c.store_id = t.store_id AND c.name = l.name
),
facts AS (
    SELECT ticket_id,
           count(*) FILTER (WHERE qty > 0) AS n_positive,
           count(*) FILTER (WHERE qty <> 0 AND NOT known) AS n_unknown,
           count(*) FILTER (WHERE qty < 0) AS n_negative,
           count(*) FILTER (WHERE qty <> 0 AND deferred AND (pending_qty < 0 OR pending_qty > qty)) AS n_bad_pending,
           coalesce(sum(pending_qty) FILTER (WHERE qty <> 0 AND deferred), 0) AS pending,
           count(*) FILTER (WHERE qty > 0 AND known) AS n_priced,
           coalesce(sum(coalesce(price_ves, 0) * qty) FILTER (WHERE qty > 0 AND known), 0)::DECIMAL(18,4) AS total_ves,
           coalesce(sum(coalesce(unit_litres, 0) * qty) FILTER (WHERE qty > 0 AND known), 0)::DECIMAL(18,4) AS litres,
           string_agg(qty::VARCHAR || 'x ' || name, ', ' ORDER BY position) FILTER (WHERE qty > 0 AND known) AS items,
           bool_or(name = 'Recarga Botellón 20L' AND qty = 2) FILTER (WHERE qty > 0 AND known) AS has_promo_line,
           string_agg((qty - pending_qty)::VARCHAR || 'x ' || name, ', ' ORDER BY position) FILTER (WHERE qty > 0 AND known AND qty - pending_qty > 0) AS items_now,
           coalesce(sum(coalesce(unit_litres, 0) * (qty - pending_qty)) FILTER (WHERE qty > 0 AND known AND qty - pending_qty > 0), 0)::DECIMAL(18,4) AS litres_now,
           string_agg(pending_qty::VARCHAR || 'x ' || name, ', ' ORDER BY position) FILTER (WHERE qty > 0 AND known AND pending_qty > 0) AS items_later,
           coalesce(sum(coalesce(unit_litres, 0) * pending_qty) FILTER (WHERE qty > 0 AND known AND pending_qty > 0), 0)::DECIMAL(18,4) AS litres_later
    FROM ln GROUP BY ticket_id
),
tf AS (
    SELECT t.*, f.* EXCLUDE (ticket_id),
      CASE WHEN coalesce(f.n_positive, 0) = 0 THEN 'empty'
           WHEN coalesce(f.n_unknown, 0) > 0 THEN 'unknown_product'
           WHEN coalesce(f.n_negative, 0) > 0 OR coalesce(f.n_bad_pending, 0) > 0
                OR coalesce(length(t.ref1) > 10, false) OR coalesce(length(t.ref2) > 10, false) OR t.change_ves < 0 THEN 'out_of_range'
           WHEN t.deferred AND coalesce(f.pending, 0) > 0 AND (coalesce(regexp_replace(t.customer, '^\s+|\s+$', '', 'g'), '') = '') THEN 'no_customer'
           WHEN t.deferred AND coalesce(f.pending, 0) = 0 THEN 'nothing_pending'
           WHEN NOT t.is_mixed AND coalesce(t.method1 IN ('Punto de Venta', 'Pago Móvil'), false) AND (coalesce(regexp_replace(t.ref1, '^\s+|\s+$', '', 'g'), '') = '') THEN 'missing_reference'
           WHEN t.is_mixed AND ((coalesce(t.method1 IN ('Punto de Venta', 'Pago Móvil'), false) AND (coalesce(regexp_replace(t.ref1, '^\s+|\s+$', '', 'g'), '') = ''))
                                OR (coalesce(t.method2 IN ('Punto de Venta', 'Pago Móvil'), false) AND (coalesce(regexp_replace(t.ref2, '^\s+|\s+$', '', 'g'), '') = ''))) THEN 'missing_split_reference'
      END AS error
    FROM tickets t LEFT JOIN facts f USING (ticket_id)
)
SELECT ticket_id, (CASE WHEN is_mixed THEN 0 WHEN method1 = 'Divisa' THEN (CASE WHEN n_priced = 1 AND coalesce(has_promo_line, false) THEN 1 ELSE 0 END)
       ELSE total_ves END)::DECIMAL(18,4) AS default_amount FROM tf WHERE n_priced > 0
