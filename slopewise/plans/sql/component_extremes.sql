SELECT axis, pid, rank() OVER (PARTITION BY axis ORDER BY coordinate DESC)::INT AS rank, coordinate,
    name, slope_type, length, height_difference, duration
FROM (
    SELECT pid, unnest(['x', 'y']) AS axis, unnest([x, y]) AS coordinate FROM {slope_coordinates}
) JOIN {slope_features} USING (pid)
QUALIFY rank <= 5
