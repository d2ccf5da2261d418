-- Parsed order messages in DuckDB SQL: every message of topic orders with its
-- envelope position, log time, raw value, why it cannot be used as an order
-- (NULL when it can) and the five payload fields typed as the stream ingest
-- types them.
WITH m AS (
  SELECT "partition", "offset", "timestamp" AS log_time, "value", try(decode("value")) AS t
  FROM order_messages WHERE topic = 'orders'
), p AS (
  SELECT *, CASE WHEN t IS NOT NULL AND t <> '' AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS o
  FROM m
)
SELECT "partition", "offset", log_time, "value",
  CASE WHEN "value" IS NULL THEN 'tombstone'
       WHEN o IS NULL THEN 'not_object'
       WHEN json_extract_string(o, '$."order_id"') IS NULL THEN 'no_order_id'
       WHEN json_type(o, '$."price"') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR json_type(o, '$."price"') IS NULL THEN 'no_price'
  END AS reason,
  json_extract_string(o, '$."order_id"') AS order_id,
  json_extract_string(o, '$."product_name"') AS product_name,
  CASE WHEN json_type(o, '$."price"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$."price"') AS DOUBLE) END AS price,
  CASE WHEN json_type(o, '$."quantity"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(o, '$."quantity"') AS VARCHAR) AS INTEGER) END AS quantity,
  json_extract_string(o, '$."timestamp"') AS "timestamp"
FROM p
