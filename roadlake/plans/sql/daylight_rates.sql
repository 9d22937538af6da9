-- Incidents per value of each daylight field.
SELECT 'Sunrise_Sunset' AS field, Sunrise_Sunset AS value, count(*) AS incidents FROM accident_history GROUP BY ALL
UNION ALL SELECT 'Civil_Twilight', Civil_Twilight, count(*) FROM accident_history GROUP BY ALL
UNION ALL SELECT 'Nautical_Twilight', Nautical_Twilight, count(*) FROM accident_history GROUP BY ALL
UNION ALL SELECT 'Astronomical_Twilight', Astronomical_Twilight, count(*) FROM accident_history GROUP BY ALL
