-- The messages whose body is a complete JSON object.
SELECT *
FROM (SELECT *, TRY_CAST(decode(msg_value, 'replace') AS JSON) AS body FROM ${topic_messages})
WHERE json_type(body) = 'OBJECT'
