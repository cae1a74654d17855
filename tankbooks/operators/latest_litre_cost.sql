WITH lt AS (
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
)
SELECT store_id, cost_per_litre_usd FROM llc
