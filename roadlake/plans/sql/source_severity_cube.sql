-- Incident counts over the cube of state, source and severity.
SELECT CAST(grouping(State, Source, Severity) AS INTEGER) AS grouping_id, State, Source, Severity, count(*) AS incidents
FROM accident_history GROUP BY CUBE (State, Source, Severity)
