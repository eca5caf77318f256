WITH valid AS (FROM {slope_features}),
pairs AS (
    SELECT a.pid, b.pid AS neighbor_pid, round(list_distance(a.features, b.features), 6) AS distance
    FROM valid a JOIN valid b ON a.pid <> b.pid
)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY distance, neighbor_pid)::INT AS rank,
    neighbor_pid, distance
FROM pairs
QUALIFY rank <= 10
