-- Conversation headers after applying the logged upserts in order (deletes ignored).
WITH ups AS (
    SELECT id, arg_max(struct_pack(t := title, c := createdAt, u := updatedAt),
                       struct_pack(a := changed_at, b := change_id)) AS v
    FROM conversation_changes WHERE op = 'upsert' GROUP BY id
)
SELECT id, title, createdAt, updatedAt FROM chat_conversations WHERE id NOT IN (SELECT id FROM ups)
UNION ALL
SELECT id, v.t AS title, v.c AS createdAt, v.u AS updatedAt FROM ups
