-- Incidents per combination of the thirteen road-feature flags, per day and place.
SELECT Amenity, Bump, Crossing, Give_Way, Junction, No_Exit, Railway, Roundabout, Station, Stop,
       Traffic_Calming, Traffic_Signal, Turning_Loop,
       CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", County, State, Country, count(*) AS "count"
FROM accident_history GROUP BY ALL
