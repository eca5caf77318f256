WITH described AS (
    SELECT id, json_object(
        'height_diff', altitude_from::BIGINT - altitude_to, 'length', length, 'duration', duration,
        'slope_category', slope_cat, 'slope_type', slope_type, 'region', region_id
    )::VARCHAR AS text
    FROM pistes
)
SELECT id, text, embedding FROM described JOIN {hashed of described} USING (text)
