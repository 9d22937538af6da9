-- Incidents and distinct cities per five-digit postal area.
SELECT State, substr(trim(Zipcode), 1, 5) AS zip5, count(*) AS incidents, count(DISTINCT City) AS cities
FROM accident_history WHERE length(trim(Zipcode)) >= 5 GROUP BY ALL
