SELECT *, visits / count(*) OVER persona AS weight, visits / sum(visits) OVER persona AS share
FROM (SELECT persona_guid, cluster, count(*) AS visits FROM {ordered_history} GROUP BY ALL)
WINDOW persona AS (PARTITION BY persona_guid)
