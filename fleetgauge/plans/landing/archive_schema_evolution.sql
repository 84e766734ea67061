WITH landed AS (
    SELECT partition_id, msg_offset,
           CASE WHEN broker_time < TIMESTAMP '2026-03-16 06:00:30' THEN '1.0'
                WHEN broker_time < TIMESTAMP '2026-03-16 14:00:30' THEN '1.1'
                ELSE '2.0' END AS contract_version,
           device_id, event_time, event_duration, temperature, status
    FROM ${accepted_messages}
), declared AS (
    SELECT contract_version,
           arg_min(field_type, rule_id) FILTER (field_name = 'humidity') = 'float' AS has_humidity,
           arg_min(field_type, rule_id) FILTER (field_name = 'firmware') <> 'float' AS has_firmware
    FROM event_contract
    WHERE field_role = 'body' AND field_type IN ('float', 'string', 'enum')
    GROUP BY contract_version
), sent AS (
    SELECT partition_id, msg_offset,
           max(coalesce(TRY_CAST(content AS FLOAT), if(content LIKE '-%', '-inf', 'inf')::FLOAT)) FILTER (
               field_name = 'humidity' AND (json_type = 'number' OR content IN ('NaN', 'Infinity', '-Infinity'))
           ) AS humidity,
           max(content) FILTER (field_name = 'firmware') AS firmware
    FROM ${message_fields}
    GROUP BY ALL
)
SELECT landed.*, if(has_humidity, humidity, NULL) AS humidity, if(has_firmware, firmware, NULL) AS firmware
FROM landed JOIN sent USING (partition_id, msg_offset) LEFT JOIN declared USING (contract_version)
