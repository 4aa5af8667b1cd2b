-- Messages of conversations whose last logged change is not a delete.
WITH last AS (
    SELECT id, arg_max(op, struct_pack(a := changed_at, b := change_id)) AS op
    FROM conversation_changes GROUP BY id
)
SELECT * FROM chat_messages
WHERE conversation_id NOT IN (SELECT id FROM last WHERE op = 'delete')
