-- Headers after replaying every logged change in order, with their message counts.
WITH last AS (
    SELECT id, arg_max(struct_pack(op := op, t := title, c := createdAt, u := updatedAt),
                       struct_pack(a := changed_at, b := change_id)) AS v
    FROM conversation_changes GROUP BY id
),
headers AS (
    SELECT id, title, createdAt, updatedAt FROM chat_conversations WHERE id NOT IN (SELECT id FROM last)
    UNION ALL
    SELECT id, v.t, v.c, v.u FROM last WHERE v.op = 'upsert'
),
counts AS (
    SELECT conversation_id AS id, count(*) AS n FROM chat_messages
    WHERE conversation_id NOT IN (SELECT id FROM last WHERE v.op = 'delete')
    GROUP BY conversation_id
)
SELECT h.id, h.title, h.createdAt, h.updatedAt, CAST(coalesce(c.n, 0) AS BIGINT) AS messages
FROM headers h LEFT JOIN counts c USING (id)
