-- Title of each conversation: its first non-blank user message, cut to 50 characters.
WITH m AS (
    SELECT conversation_id, id, createdAt,
           regexp_replace(content, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
    FROM chat_messages WHERE role = 'user'
),
firsts AS (
    SELECT conversation_id, arg_min(t, struct_pack(c := createdAt, i := id)) AS t
    FROM m WHERE t <> '' GROUP BY conversation_id
)
SELECT c.id,
       CASE WHEN f.t IS NULL THEN 'Nova Conversa'
            WHEN length(f.t) <= 50 THEN f.t
            ELSE substring(f.t, 1, 50) || '...' END AS title
FROM chat_conversations c LEFT JOIN firsts f ON f.conversation_id = c.id
