WITH measured AS (SELECT *, altitude_from::BIGINT - altitude_to AS fall FROM pistes)
SELECT id, rid,
    fall IS NOT NULL AND length IS NOT NULL AND duration IS NOT NULL AND slope_cat IS NOT NULL
        AND slope_type IS NOT NULL AND region_id IS NOT NULL AS complete,
    [
        coalesce(fall / nullif(max(fall) OVER (), 0), fall * 0),
        coalesce(length / nullif(max(length) OVER (), 0), length * 0),
        coalesce(duration / nullif(max(duration) OVER (), 0), duration * 0),
        coalesce(list_position(['easy', 'medium', 'hard'], slope_cat), -3) / 3,
        coalesce(list_position(['blue', 'red', 'black', 'orange'], slope_type), -4) / 4,
        0
    ]::DOUBLE[] AS features
FROM measured
