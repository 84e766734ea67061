-- The verdict of every enforceable rule on every message.
WITH seen AS (
    SELECT partition_id, msg_offset, device_id, unnest((SELECT list(rule_id) FROM event_contract)) AS rule_id
    FROM ${topic_messages}
), judged AS (
    SELECT partition_id, msg_offset, rule_id, field_type, allowed_values,
           if(field_role = 'key', 'string', json_type) AS value_type,
           if(field_role = 'key', device_id, content) AS value_text
    FROM seen
    JOIN event_contract USING (rule_id)
    LEFT JOIN (SELECT * EXCLUDE (device_id) FROM ${message_fields}) USING (partition_id, msg_offset, field_name)
    WHERE field_type IN ('string', 'float', 'datetime', 'enum')
)
SELECT partition_id, msg_offset, rule_id,
       CASE WHEN value_text IS NULL THEN 'missing'
            WHEN value_type <> if(field_type IN ('string', 'enum'), 'string', 'number') THEN 'wrong_type'
            WHEN field_type = 'enum' AND list_contains(allowed_values, value_text) IS NOT TRUE THEN 'out_of_domain'
            WHEN field_type = 'datetime'
                 AND TRY_CAST(value_text AS DOUBLE) NOT BETWEEN -62135596800 AND 253402300799 THEN 'out_of_domain'
            ELSE 'valid' END AS verdict
FROM judged
