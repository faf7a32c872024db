"""Expected-result SQL (DuckDB dialect) for some jobs.

Each constant reads the tables as views named after them and computes what
the job of the same name returns. Jobs whose inputs are Protobuf bytes have no
entry here: plain SQL cannot decode them, and their tests compare against a
record-at-a-time model instead.
"""

from __future__ import annotations

# Tenant-topic images: after when it is an object, else before; id, name and
# creation time read from the chosen image.
_KEPT_IMAGES = """
WITH d AS (
  SELECT "partition", "offset", "timestamp", CAST(decode(value) AS JSON) AS v
  FROM tenant_changes WHERE value IS NOT NULL),
k AS (
  SELECT *, coalesce(json_type(v, '$.after') = 'OBJECT', false) AS ha,
            coalesce(json_type(v, '$.before') = 'OBJECT', false) AS hb
  FROM d),
img AS (
  SELECT "partition", "offset", "timestamp", json_extract_string(v, '$.op') AS op,
         CASE WHEN ha THEN json_extract(v, '$.after') ELSE json_extract(v, '$.before') END AS im
  FROM k WHERE ha OR hb),
typed AS (
  SELECT "partition", "offset", "timestamp", op,
         CASE WHEN json_type(im, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
              THEN TRY_CAST(json_extract_string(im, '$.id') AS BIGINT) END AS tenant_id,
         CASE WHEN json_type(im, '$.name') = 'VARCHAR' THEN json_extract_string(im, '$.name') END AS name,
         TRY_CAST(json_extract_string(im, '$.created_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at
  FROM img)
"""

CDC_DROP_EMPTY_SQL = _KEPT_IMAGES + """
SELECT "partition", "offset", op FROM typed
"""

CDC_ROW_IMAGE_SQL = _KEPT_IMAGES + """
SELECT "partition", "offset", tenant_id AS id, name, created_at FROM typed
"""

CDC_REKEY_SQL = _KEPT_IMAGES + """
SELECT "partition", "offset", tenant_id FROM typed WHERE tenant_id IS NOT NULL
"""

TENANT_LOOKUP_BUILD_SQL = _KEPT_IMAGES + """
SELECT tenant_id, name, created_at, op AS last_op, "partition" AS last_partition, "offset" AS last_offset
FROM typed WHERE tenant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

LATEST_BY_KEY_SQL = _KEPT_IMAGES + """
SELECT tenant_id, name, created_at FROM typed WHERE tenant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

TENANT_LOOKUP_AS_OF_SQL = _KEPT_IMAGES + """
SELECT tenant_id, name, created_at, op AS last_op, "partition" AS last_partition, "offset" AS last_offset
FROM typed WHERE tenant_id IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

TENANT_VERSIONS_SQL = _KEPT_IMAGES + """
SELECT "partition", "offset", tenant_id, name, created_at, op, "timestamp" AT TIME ZONE 'UTC' AS valid_from,
       lead("timestamp") OVER (PARTITION BY tenant_id ORDER BY "timestamp", "partition", "offset")
         AT TIME ZONE 'UTC' AS valid_to
FROM typed WHERE tenant_id IS NOT NULL
"""

CDC_TABLE_FILTER_SQL = """
SELECT lsn, schema_name, table_name, op FROM captured_changes
WHERE regexp_full_match(schema_name || '.' || table_name, 'public.tenants_tenant', 'i')
"""

CDC_TOPIC_ROUTE_SQL = """
SELECT lsn, 'pg_.' || schema_name || '.' || table_name AS raw_topic, 'tenants' AS topic FROM captured_changes
"""

CDC_SNAPSHOT_SQL = """
SELECT id AS key_id, 'r' AS op, false AS before_present, id AS after_id, name AS after_name,
       created_at AT TIME ZONE 'UTC' AS after_created_at
FROM tenant_rows
"""

# Blank: empty or only U+0009-000D, U+001C-001F, U+0020, U+1680, U+2000-2006,
# U+2008-200A, U+2028, U+2029, U+205F, U+3000.
BLANK_NAME_FILTER_SQL = r"""
SELECT id, regexp_full_match(coalesce(name, ''),
  '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') AS blank
FROM tenant_rows
"""

TABLE_LOOKUP_SQL = """
SELECT r.request_id, r.tenant_id, t.name, t.created_at AT TIME ZONE 'UTC' AS created_at,
       CASE WHEN t.id IS NULL THEN 'Tenant not found' END AS error
FROM (SELECT DISTINCT request_id, tenant_id FROM tenant_requests
      WHERE method = 'GET' AND tenant_id IS NOT NULL) r
LEFT JOIN tenant_rows t ON t.id = r.tenant_id
"""

# Requests once per request_id, validated: JSON object body (null counts as
# {}), then the name: required (not for PATCH), not null, not boolean, array
# or object; trimmed of whitespace (U+0009-000D, U+001C-001F, U+0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000); not
# empty, at most 255 characters, no U+0000.
_VALIDATED = r"""
WITH r AS (
  SELECT * FROM tenant_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1),
b AS (
  SELECT *, json_valid(coalesce(body, '{}')) AS ok,
         CASE WHEN json_valid(coalesce(body, '{}')) THEN coalesce(body, '{}') END AS doc
  FROM r WHERE method IN ('POST', 'PUT', 'PATCH')),
o AS (
  SELECT *, json_type(doc) AS top, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS obj FROM b),
t AS (
  SELECT *, json_type(obj, '$.name') AS kind, json_extract_string(obj, '$.name') AS raw FROM o),
c AS (
  SELECT *, regexp_replace(raw,
    '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g') AS cleaned
  FROM t),
v AS (
  SELECT request_id, method, tenant_id, received_at, kind, cleaned,
    CASE WHEN NOT ok THEN 'parse_error'
         WHEN top <> 'OBJECT' THEN 'invalid'
         WHEN kind IS NULL THEN CASE WHEN method = 'PATCH' THEN NULL ELSE 'required' END
         WHEN kind = 'NULL' THEN 'null'
         WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN 'invalid'
         WHEN cleaned = '' THEN 'blank'
         WHEN length(cleaned) > 255 THEN 'max_length'
         WHEN strpos(cleaned, chr(0)) > 0 THEN 'null_characters_not_allowed'
    END AS error
  FROM c)
"""

VALIDATE_ROWS_SQL = _VALIDATED + """
SELECT request_id, method, tenant_id,
       CASE WHEN error IS NULL AND kind IS NOT NULL THEN cleaned END AS name, error
FROM v
"""

TABLE_INSERT_SQL = _VALIDATED + """
SELECT id, name, created_at AT TIME ZONE 'UTC' AS created_at FROM tenant_rows
UNION ALL
SELECT (SELECT max(id) FROM tenant_rows) + row_number() OVER (ORDER BY request_id), cleaned,
       received_at AT TIME ZONE 'UTC'
FROM v WHERE method = 'POST' AND error IS NULL
"""

TABLE_UPDATE_SQL = _VALIDATED + """
SELECT t.id, coalesce(u.name, t.name) AS name, t.created_at AT TIME ZONE 'UTC' AS created_at
FROM tenant_rows t
LEFT JOIN (
  SELECT tenant_id, arg_max(cleaned, request_id) AS name FROM v
  WHERE method IN ('PUT', 'PATCH') AND error IS NULL AND kind IS NOT NULL
    AND tenant_id IN (SELECT id FROM tenant_rows)
  GROUP BY tenant_id) u ON u.tenant_id = t.id
"""

TABLE_DELETE_SQL = """
SELECT id, name, created_at AT TIME ZONE 'UTC' AS created_at FROM tenant_rows
WHERE id NOT IN (SELECT tenant_id FROM tenant_requests WHERE method = 'DELETE' AND tenant_id IS NOT NULL)
"""

TENANT_LOOKUP_MERGE_SQL = TENANT_LOOKUP_BUILD_SQL

CDC_JSON_DECODE_SQL = """
WITH d AS (
  SELECT "partition", "offset", value IS NULL AS tombstone,
         CASE WHEN value IS NOT NULL THEN CAST(decode(value) AS JSON) END AS v
  FROM tenant_changes),
k AS (
  SELECT *, coalesce(json_type(v, '$.before') = 'OBJECT', false) AS has_before,
            coalesce(json_type(v, '$.after') = 'OBJECT', false) AS has_after
  FROM d)
SELECT "partition", "offset", tombstone, json_extract_string(v, '$.op') AS op,
  has_before,
  CASE WHEN has_before AND json_type(v, '$.before.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
       THEN TRY_CAST(json_extract_string(v, '$.before.id') AS BIGINT) END AS before_id,
  CASE WHEN has_before AND json_type(v, '$.before.name') = 'VARCHAR' THEN json_extract_string(v, '$.before.name') END AS before_name,
  CASE WHEN has_before THEN TRY_CAST(json_extract_string(v, '$.before.created_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
       END AS before_created_at,
  has_after,
  CASE WHEN has_after AND json_type(v, '$.after.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
       THEN TRY_CAST(json_extract_string(v, '$.after.id') AS BIGINT) END AS after_id,
  CASE WHEN has_after AND json_type(v, '$.after.name') = 'VARCHAR' THEN json_extract_string(v, '$.after.name') END AS after_name,
  CASE WHEN has_after THEN TRY_CAST(json_extract_string(v, '$.after.created_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
       END AS after_created_at
FROM k
"""

# Requests applied in request_id order. Accepted creates take ids after the
# largest existing id; a row lives from its creation until its first delete
# after that; updates and deletes need a living row at their position.
_APPLIED = _VALIDATED + """
, created AS (
  SELECT (SELECT max(id) FROM tenant_rows) + row_number() OVER (ORDER BY request_id) AS id,
         cleaned AS name, received_at AS created_at, request_id AS create_rid
  FROM v WHERE method = 'POST' AND error IS NULL),
universe AS (
  SELECT id, name, created_at, CAST(-9223372036854775808 AS BIGINT) AS create_rid FROM tenant_rows
  UNION ALL SELECT id, name, created_at, create_rid FROM created),
dels AS (
  SELECT u.id, min(r.request_id) AS delete_rid
  FROM r JOIN universe u ON r.tenant_id = u.id AND r.request_id > u.create_rid
  WHERE r.method = 'DELETE' GROUP BY u.id),
life AS (SELECT u.*, d.delete_rid FROM universe u LEFT JOIN dels d ON d.id = u.id),
updates AS (
  SELECT v.request_id, v.method, v.tenant_id, v.kind, v.cleaned
  FROM v JOIN life l ON v.tenant_id = l.id AND v.request_id > l.create_rid
       AND (l.delete_rid IS NULL OR v.request_id < l.delete_rid)
  WHERE v.method IN ('PUT', 'PATCH') AND v.error IS NULL)
"""

TENANT_TABLE_APPLY_REQUESTS_SQL = _APPLIED + """
SELECT l.id, coalesce(n.name, l.name) AS name, l.created_at AT TIME ZONE 'UTC' AS created_at
FROM life l
LEFT JOIN (SELECT tenant_id, arg_max(cleaned, request_id) AS name FROM updates
           WHERE kind IS NOT NULL GROUP BY tenant_id) n ON n.tenant_id = l.id
WHERE l.delete_rid IS NULL
"""

REQUEST_REJECTS_SQL = _APPLIED + """
SELECT request_id, method, tenant_id, body, error FROM (
  SELECT v.request_id, v.method, v.tenant_id, r.body, v.error
  FROM v JOIN r USING (request_id) WHERE v.method = 'POST'
  UNION ALL
  SELECT v.request_id, v.method, v.tenant_id, r.body,
         CASE WHEN l.id IS NULL OR v.request_id <= l.create_rid
                   OR (l.delete_rid IS NOT NULL AND v.request_id >= l.delete_rid) THEN 'not_found'
              ELSE v.error END
  FROM v JOIN r USING (request_id) LEFT JOIN life l ON v.tenant_id = l.id
  WHERE v.method IN ('PUT', 'PATCH')
  UNION ALL
  SELECT r.request_id, r.method, r.tenant_id, r.body, 'not_found'
  FROM r LEFT JOIN life l ON r.tenant_id = l.id
  WHERE r.method = 'DELETE' AND (l.delete_rid IS NULL OR r.request_id <> l.delete_rid)
) WHERE error IS NOT NULL
"""

CDC_CHANGE_FEED_SQL = _APPLIED + """
, names AS (
  SELECT id, create_rid AS rid, name FROM universe
  UNION ALL SELECT tenant_id, request_id, cleaned FROM updates WHERE kind IS NOT NULL),
writes AS (
  SELECT tenant_id AS id, request_id AS rid, method, CASE WHEN kind IS NOT NULL THEN cleaned END AS own
  FROM updates
  UNION ALL SELECT id, delete_rid, 'DELETE', NULL FROM life WHERE delete_rid IS NOT NULL),
prior AS (
  SELECT w.*, (SELECT arg_max(n.name, n.rid) FROM names n WHERE n.id = w.id AND n.rid < w.rid) AS before_name
  FROM writes w)
SELECT create_rid AS request_id, 0 AS sub, 'c' AS op, id AS key_id, NULL AS before_name, name AS after_name
FROM created
UNION ALL
SELECT rid, 0, CASE WHEN method = 'DELETE' THEN 'd' ELSE 'u' END, id, before_name,
       CASE WHEN method = 'DELETE' THEN NULL ELSE coalesce(own, before_name) END
FROM prior
UNION ALL
SELECT rid, 1, NULL, id, NULL, NULL FROM prior WHERE method = 'DELETE'
"""
