-- The decoded messages that pass the landing filter.
SELECT * FROM ${decoded_messages} WHERE failed_filter IS NULL
