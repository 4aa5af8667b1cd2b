-- Requests per route (rejected, db, docs, generic) with their SQL replies and accepted queries.
WITH once AS (SELECT DISTINCT ON (request_id) request_id, conversation_id, body FROM ask_requests),
valid AS (
    SELECT request_id, conversation_id, CASE WHEN json_valid(body) THEN body END AS j FROM once
),
objects AS (
    SELECT request_id, conversation_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM valid
),
parsed AS (
    SELECT request_id, conversation_id, obj IS NOT NULL AS is_object,
           json_type(obj, '$.question') AS qtype,
           json_extract(obj, '$.question')::VARCHAR AS qjson,
           regexp_replace(json_extract_string(obj, '$.question'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text
    FROM objects
),
judged AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'malformed'
                WHEN qtype IS NULL OR qtype = 'NULL' OR qjson IN ('false', '[]', '{}')
                     OR (qtype IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(qjson AS DOUBLE) = 0) THEN 'blank'
                WHEN qtype <> 'VARCHAR' THEN 'malformed'
                WHEN text = '' THEN 'blank'
                ELSE 'ok' END AS status
    FROM parsed
),
ok AS (SELECT request_id FROM judged WHERE status = 'ok'),
latest AS (
    SELECT request_id, arg_max_null(payload, struct_pack(t := replied_at, r := reply_id)) AS payload
    FROM model_replies WHERE stage = 'classify' GROUP BY request_id
),
raw AS (
    SELECT o.request_id,
           CASE WHEN json_valid(l.payload) THEN l.payload END AS j
    FROM ok o LEFT JOIN latest l USING (request_id)
),
obj AS (SELECT request_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM raw),
intents AS (
    SELECT request_id, CASE WHEN json_type(o, '$.intent') = 'VARCHAR' THEN json_extract_string(o, '$.intent') END AS raw_intent
    FROM obj
),
routes AS (
    SELECT j.request_id,
           CASE WHEN j.status <> 'ok' THEN 'rejected' ELSE i.intent END AS route
    FROM judged j LEFT JOIN (
        SELECT request_id, CASE WHEN raw_intent IN ('db', 'docs') THEN raw_intent ELSE 'generic' END AS intent FROM intents
    ) i USING (request_id)
),
screened AS (
    SELECT request_id,
           CASE WHEN json_type(o) = 'OBJECT' THEN coalesce(json_extract_string(o, '$.sql'), '') END AS sql
    FROM (SELECT request_id, CASE WHEN json_valid(payload) THEN payload END AS o FROM model_replies WHERE stage = 'sql')
),
statuses AS (
    SELECT request_id,
           CASE WHEN sql IS NULL THEN 'bad_json'
                WHEN sql = '' THEN 'empty'
                WHEN NOT (regexp_matches(regexp_replace(split_part(sql, ';', 1), '^(\s|--[^\n]*(\n|$))+', ''), '(?i)^select\b')
                          OR (regexp_matches(regexp_replace(split_part(sql, ';', 1), '^(\s|--[^\n]*(\n|$))+', ''), '(?i)^with\b')
                              AND lower(regexp_extract(
                                  regexp_replace(regexp_replace(regexp_replace(regexp_replace(split_part(sql, ';', 1),
                                      '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'),
                                  '(?is)^\s*with\b.*?\b(select|insert|update|delete|merge|values)\b', 1)) = 'select'))
                     THEN 'not_select'
                WHEN regexp_matches(lower(sql), '(insert|update|delete|drop|alter|create|grant|revoke|truncate|call|copy)') THEN 'forbidden'
                ELSE 'ok' END AS status
    FROM screened
),
per_request AS (
    SELECT request_id, count(*) AS replies, count(*) FILTER (WHERE status = 'ok') AS accepted FROM statuses GROUP BY request_id
),
totals AS (
    SELECT route, count(*) AS requests, coalesce(sum(replies), 0) AS sql_replies, coalesce(sum(accepted), 0) AS sql_accepted
    FROM routes LEFT JOIN per_request USING (request_id) GROUP BY route
)
SELECT r.route, CAST(coalesce(t.requests, 0) AS BIGINT) AS requests, CAST(coalesce(t.sql_replies, 0) AS BIGINT) AS sql_replies,
       CAST(coalesce(t.sql_accepted, 0) AS BIGINT) AS sql_accepted
FROM (VALUES ('rejected'), ('db'), ('docs'), ('generic')) AS r(route) LEFT JOIN totals t USING (route)
