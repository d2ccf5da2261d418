-- Typed Bronze records in DuckDB SQL: the Silver rows of the batch job, one per
-- record, with the landing columns (object_key, landed_at, body) and the
-- record's position within an array line.  Tests compare the Spark parse with it.
WITH lines AS (
  SELECT object_key, landed_at, body,
         regexp_replace(regexp_replace(body, '^\x{FEFF}', ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM landed_orders
  WHERE body IS NOT NULL AND regexp_full_match(object_key, 'orders/[^/]+\.json')
), kinds AS (
  SELECT *, CASE WHEN t LIKE '{%' AND json_valid(t) AND json_type(t) = 'OBJECT' THEN 'object'
                 WHEN t LIKE '[%' AND json_valid(t) AND json_type(t) = 'ARRAY' THEN 'array'
                 ELSE 'corrupt' END AS kind
  FROM lines WHERE t <> ''
), objs AS (
  SELECT object_key, landed_at, body, 0 AS element, false AS corrupt, true AS is_object, t::JSON AS o FROM kinds WHERE kind = 'object'
  UNION ALL
  SELECT object_key, landed_at, body, u.i - 1 AS element, false AS corrupt, json_type(u.e) = 'OBJECT' AS is_object,
    CASE WHEN json_type(u.e) = 'OBJECT' THEN u.e END AS o
  FROM kinds, LATERAL (SELECT unnest(json_extract(t, '$[*]')) AS e, generate_subscripts(json_extract(t, '$[*]'), 1) AS i) u
  WHERE kind = 'array'
  UNION ALL
  SELECT object_key, landed_at, body, 0, true, false, NULL FROM kinds WHERE kind = 'corrupt'
), txt AS (
  SELECT object_key, landed_at, body, element, corrupt, is_object,
    json_extract_string(o, '$."order_id"') AS order_id,
    json_extract_string(o, '$."customer_id"') AS customer_id,
    json_extract_string(o, '$."product_name"') AS product_name,
    json_extract_string(o, '$."price"') AS price,
    json_extract_string(o, '$."status"') AS status,
    json_extract_string(o, '$."created_at"') AS created_at
  FROM objs
)
SELECT object_key, landed_at, body, element, corrupt, is_object,
  order_id AS t_order_id, customer_id AS t_customer_id, product_name AS t_product_name,
  price AS t_price, status AS t_status, created_at AS t_created_at,
  order_id AS order_uuid,
  CASE WHEN NOT regexp_full_match(trim(customer_id, ' \t\r\n'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
       ELSE TRY_CAST(trunc(TRY_CAST(trim(customer_id, ' \t\r\n') AS DECIMAL(38,6))) AS INTEGER) END AS customer_id,
  product_name,
  CASE WHEN regexp_full_match(trim(price, ' \t\r\n'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN')
       THEN TRY_CAST(trim(price, ' \t\r\n') AS DOUBLE) END AS price,
  status,
  CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
       THEN TRY_CAST(CASE WHEN regexp_matches(created_at, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN created_at
                          WHEN length(created_at) = 10 THEN created_at || ' 00:00:00Z' ELSE created_at || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at
FROM txt
