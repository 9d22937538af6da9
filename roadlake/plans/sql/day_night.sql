-- Incidents per combination of the four daylight fields, per day and place.
SELECT Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight,
       CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", County, State, Country, count(*) AS "count"
FROM accident_history GROUP BY ALL
