WITH complete AS (FROM {complete_pistes}),
pairs AS (
    SELECT a, b, round(list_distance(a.features, b.features), 6) AS distance,
        1 + a.visits * (rank() OVER (PARTITION BY a.id ORDER BY distance) - 1) AS place
    FROM complete a JOIN complete b ON a.id <> b.id
    WHERE a.visits > 0
    QUALIFY place <= 3
)
SELECT a.id AS id, b.id AS id_other, place::INT AS rank, a.visits AS visits, distance,
    a.name AS name, b.name AS name_other,
    a.altitude_from - a.altitude_to AS height_diff,
    b.altitude_from - b.altitude_to AS height_diff_other,
    a.length AS length, b.length AS length_other,
    a.duration AS duration, b.duration AS duration_other,
    a.slope_cat AS slope_cat, b.slope_cat AS slope_cat_other,
    a.slope_type AS slope_type, b.slope_type AS slope_type_other,
    a.region_id AS region_id, b.region_id AS region_id_other
FROM pairs
