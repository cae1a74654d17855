WITH g AS (SELECT row_id, count(*) AS copies, any_value(store_id) AS store_id, any_value(sale_date) AS sale_date,
                  any_value(amount) AS amount, any_value(litres) AS litres, any_value(status) AS status
           FROM journal GROUP BY row_id)
SELECT store_id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END) IS NULL)::BIGINT AS bad_date,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END) IS NULL AND NOT coalesce(regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'), false))::BIGINT AS bad_amount,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(litres, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'), false))::BIGINT AS bad_litres,
       count(*) FILTER (WHERE coalesce(regexp_replace(status, '^\s+|\s+$', '', 'g'), '') = '')::BIGINT AS missing_status,
       count(*) FILTER (WHERE coalesce(regexp_replace(status, '^\s+|\s+$', '', 'g'), '') <> '' AND status NOT IN ('Activa', 'Pendiente', 'Entregada')
                          AND NOT starts_with(status, 'ANULADA: '))::BIGINT AS odd_status
FROM g GROUP BY store_id
