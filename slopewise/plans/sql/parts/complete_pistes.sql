-- The complete pistes with their features and number of visits.
SELECT p.*, f.features, (SELECT count(*) FROM piste_visits v WHERE v.pid = p.rid) AS visits
FROM pistes p JOIN {piste_features} f USING (id)
WHERE f.complete
