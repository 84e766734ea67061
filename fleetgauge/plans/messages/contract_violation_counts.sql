SELECT rule_id, contract_version, field_name,
       count(*) FILTER (verdict = 'missing') AS num_missing,
       count(*) FILTER (verdict = 'wrong_type') AS num_wrong_type,
       count(*) FILTER (verdict = 'out_of_domain') AS num_out_of_domain,
       count(*) FILTER (verdict = 'valid') AS num_valid
FROM event_contract LEFT JOIN ${rule_verdicts} USING (rule_id)
WHERE field_type IN ('string', 'float', 'datetime', 'enum')
GROUP BY ALL
