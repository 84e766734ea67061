WITH centred AS (
    SELECT *, durations[(len(durations) + 1) // 2] AS median_duration FROM ${sorted_day_durations}
), spread AS (
    SELECT *, list_sort([abs(d::DOUBLE - median_duration) FOR d IN durations])[(len(durations) + 1) // 2] AS mad
    FROM centred
), trimmed AS (
    SELECT *, [d FOR d IN durations IF abs(d::DOUBLE - median_duration) <= 4.4478 * mad] AS kept FROM spread
)
SELECT device_id, date, len(durations) AS num_finite, median_duration, mad, len(kept) AS num_kept,
       kept[(95 * len(kept) + 99) // 100] AS event_duration_p95
FROM trimmed
