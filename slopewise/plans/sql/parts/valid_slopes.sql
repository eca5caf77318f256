-- The last complete listing of every slope, with its document and features.
SELECT pid, document_id, name, slope_type, difficulty, region_id, length, height_difference,
    duration,
    [
        coalesce(height_difference / nullif(max(height_difference) OVER (), 0), 0),
        coalesce(length / nullif(max(length) OVER (), 0), 0),
        coalesce(duration / nullif(max(duration) OVER (), 0), 0),
        coalesce(list_position(['easy', 'medium', 'hard'], difficulty), -3) / 7.5::DOUBLE,
        coalesce(list_position(['blue', 'red', 'black', 'orange'], slope_type), -4) / 10,
        0
    ]::DOUBLE[] AS features
FROM {winning_slopes}
