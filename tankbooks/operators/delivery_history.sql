WITH lt AS (
    SELECT row_id, store_id, (CASE WHEN regexp_full_match(regexp_replace(entry_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(entry_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) AS entry_date, entry_time, (CASE WHEN regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(litres, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) AS litres,
           coalesce((CASE WHEN regexp_full_match(regexp_replace(cost_ves, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(cost_ves, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END), 0)::DECIMAL(18,4) AS cost_ves, concept, (CASE WHEN regexp_full_match(regexp_replace(rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) AS rate
    FROM tank_ledger
)
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY entry_date DESC NULLS LAST, row_id DESC)::INTEGER AS rank,
       row_id, entry_date, litres, cost_ves, concept
FROM lt WHERE NOT coalesce(contains(lower(concept), 'gasto/nómina') OR contains(lower(concept), 'depósito'), false)
