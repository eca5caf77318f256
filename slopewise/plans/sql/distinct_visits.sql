SELECT persona_guid, pid, count(*) AS visits
FROM {visit_history}
WHERE persona_guid IS NOT NULL
GROUP BY ALL
