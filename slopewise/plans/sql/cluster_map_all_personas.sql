WITH skied AS (SELECT pid, count(*) AS n FROM {distinct_visits} GROUP BY ALL),
offered AS (SELECT pid, count(*) AS n FROM {recommend_mean_usual_region} GROUP BY ALL)
SELECT pid, x, y, cluster, coalesce(skied.n, 0) AS skied_by, coalesce(offered.n, 0) AS recommended_to
FROM {slope_coordinates} LEFT JOIN skied USING (pid) LEFT JOIN offered USING (pid)
