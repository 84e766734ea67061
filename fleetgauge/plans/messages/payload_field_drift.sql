SELECT field_name, json_type, count(*) AS num_messages, count(DISTINCT device_id) AS num_devices,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       field_name IN (
           SELECT field_name FROM event_contract WHERE contract_version = '1.0' AND field_role = 'body'
       ) AS declared
FROM ${message_fields}
GROUP BY field_name, json_type
