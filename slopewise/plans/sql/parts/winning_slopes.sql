-- The last complete listing of every slope, with all its columns.
SELECT * FROM {slope_catalog}
WHERE COLUMNS([
    'pid', 'altitude_start', 'altitude_end', 'height_difference', 'length', 'duration',
    'difficulty', 'slope_type'
]) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY document_id DESC, item_no DESC) = 1
