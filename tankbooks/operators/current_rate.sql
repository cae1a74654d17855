WITH rates AS (
    SELECT store_id,
           greatest(coalesce(max_by(v, row_id) FILTER (WHERE v IS NOT NULL AND k = 'TASA_DIA'), 60.0), 1.0) AS rate
    FROM (SELECT store_id, row_id, regexp_replace(key, '^\s+|\s+$', '', 'g') AS k,
                 CASE WHEN regexp_full_match(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                      THEN CAST(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS v
          FROM shop_settings)
    GROUP BY store_id
)
SELECT store_id, rate FROM rates
