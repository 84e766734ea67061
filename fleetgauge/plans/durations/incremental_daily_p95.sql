-- However the archive grew, the refreshed table equals the report made from all of it at once.
SELECT * FROM ${topic_to_p95_report}
