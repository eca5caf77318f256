SELECT slope_cat, count(*) AS visits, count(DISTINCT id) AS pistes
FROM piste_visits v JOIN {complete_pistes} p ON v.pid = p.rid
GROUP BY ALL
