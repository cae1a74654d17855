WITH rates AS (
    SELECT store_id,
           greatest(coalesce(max_by(v, row_id) FILTER (WHERE v IS NOT NULL AND k = 'TASA_DIA'), 60.0), 1.0) AS rate
    FROM (SELECT store_id, row_id, regexp_replace(key, '^\s+|\s+$', '', 'g') AS k,
                 CASE WHEN regexp_full_match(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                      THEN CAST(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS v
          FROM shop_settings)
    GROUP BY store_id
),
fr AS (SELECT f.*, coalesce(r.rate, 60.0) AS r FROM form_entries f LEFT JOIN rates r USING (store_id))
SELECT entry_id, store_id, ts::DATE AS entry_date, strftime(ts, '%H:%M:%S') AS entry_time, litres::DECIMAL(18,4) AS litres,
       amount::DECIMAL(18,4) AS cost_ves, coalesce(text, '') AS concept, r AS rate
FROM fr WHERE kind = 'delivery' AND litres >= 2000 AND amount >= 0
