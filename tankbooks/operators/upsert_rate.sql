WITH l AS (SELECT store_id, arg_max(amount, (ts, entry_id)) AS amount FROM form_entries WHERE kind = 'rate' AND amount IS NOT NULL GROUP BY store_id),
f AS (SELECT store_id, min(row_id) AS updated_row_id FROM shop_settings WHERE key = 'TASA_DIA' GROUP BY store_id)
SELECT l.store_id, f.updated_row_id,
       CASE WHEN contains(l.amount::VARCHAR, '.') THEN regexp_replace(regexp_replace(l.amount::VARCHAR, '0+$', ''), '\.$', '') ELSE l.amount::VARCHAR END AS value
FROM l LEFT JOIN f USING (store_id)
