-- One row per message and top-level field, by the field's last value.
SELECT partition_id, msg_offset, broker_time, device_id, field.key AS field_name,
       CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type) END AS json_type,
       field.value ->> '$' AS content
FROM ${message_objects} AS message, json_each(message.body) AS field
QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset, field.key ORDER BY field.id DESC) = 1
