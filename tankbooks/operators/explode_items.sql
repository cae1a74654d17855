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
)
SELECT row_id, pos, store_id, sale_date, qty, name, raw_name FROM items
