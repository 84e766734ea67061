SELECT partition_id, msg_offset, rule_id, field_name, verdict AS violation
FROM event_contract JOIN ${rule_verdicts} USING (rule_id)
WHERE contract_version = '1.0' AND verdict <> 'valid'
