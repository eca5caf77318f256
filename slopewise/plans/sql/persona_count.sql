SELECT count(*) AS personas FROM (SELECT DISTINCT persona_guid FROM {session_activity})
