WITH complete AS (FROM {complete_pistes}),
pooled AS (
    SELECT [
        avg(features[1]), avg(features[2]), avg(features[3]),
        avg(features[4]), avg(features[5]), avg(features[6])
    ] AS profile
    FROM piste_visits v JOIN complete p ON v.pid = p.rid
    HAVING count(*) > 0
)
SELECT row_number() OVER (ORDER BY distance, id)::INT AS rank, id, distance, rid, name,
    altitude_from, altitude_to, length, duration, slope_cat, slope_type, region_id
FROM (SELECT *, round(list_distance(features, profile), 6) AS distance FROM complete, pooled)
WHERE visits = 0
QUALIFY rank <= 3
