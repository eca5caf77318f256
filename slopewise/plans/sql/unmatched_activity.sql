SELECT segment_type,
    CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN id IN (SELECT pid FROM {slope_features}) THEN 'valid_slope'
        WHEN id IN (SELECT pid FROM {slope_catalog}) THEN 'incomplete_slope'
        ELSE 'unknown_id'
    END AS outcome,
    count(*) AS segments, count(DISTINCT id) AS ids
FROM {session_activity}
GROUP BY 1, 2
