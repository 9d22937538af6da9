-- Missing values and distinct counts for every column, with the duplicate whole-row count.
WITH p AS (
SELECT 'ID' AS column_name, count(*) AS "rows", count(*) - count(ID) AS nulls, count(DISTINCT ID) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Source' AS column_name, count(*) AS "rows", count(*) - count(Source) AS nulls, count(DISTINCT Source) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Severity' AS column_name, count(*) AS "rows", count(*) - count(Severity) AS nulls, count(DISTINCT Severity) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Start_Time' AS column_name, count(*) AS "rows", count(*) - count(Start_Time) AS nulls, count(DISTINCT Start_Time) AS distinct_values FROM accident_history
UNION ALL
SELECT 'End_Time' AS column_name, count(*) AS "rows", count(*) - count(End_Time) AS nulls, count(DISTINCT End_Time) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Start_Lat' AS column_name, count(*) AS "rows", count(*) - count(Start_Lat) AS nulls, count(DISTINCT Start_Lat) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Start_Lng' AS column_name, count(*) AS "rows", count(*) - count(Start_Lng) AS nulls, count(DISTINCT Start_Lng) AS distinct_values FROM accident_history
UNION ALL
SELECT 'End_Lat' AS column_name, count(*) AS "rows", count(*) - count(End_Lat) AS nulls, count(DISTINCT End_Lat) AS distinct_values FROM accident_history
UNION ALL
SELECT 'End_Lng' AS column_name, count(*) AS "rows", count(*) - count(End_Lng) AS nulls, count(DISTINCT End_Lng) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Distance_mi' AS column_name, count(*) AS "rows", count(*) - count(Distance_mi) AS nulls, count(DISTINCT Distance_mi) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Description' AS column_name, count(*) AS "rows", count(*) - count(Description) AS nulls, count(DISTINCT Description) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Street' AS column_name, count(*) AS "rows", count(*) - count(Street) AS nulls, count(DISTINCT Street) AS distinct_values FROM accident_history
UNION ALL
SELECT 'City' AS column_name, count(*) AS "rows", count(*) - count(City) AS nulls, count(DISTINCT City) AS distinct_values FROM accident_history
UNION ALL
SELECT 'County' AS column_name, count(*) AS "rows", count(*) - count(County) AS nulls, count(DISTINCT County) AS distinct_values FROM accident_history
UNION ALL
SELECT 'State' AS column_name, count(*) AS "rows", count(*) - count(State) AS nulls, count(DISTINCT State) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Zipcode' AS column_name, count(*) AS "rows", count(*) - count(Zipcode) AS nulls, count(DISTINCT Zipcode) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Country' AS column_name, count(*) AS "rows", count(*) - count(Country) AS nulls, count(DISTINCT Country) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Timezone' AS column_name, count(*) AS "rows", count(*) - count(Timezone) AS nulls, count(DISTINCT Timezone) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Airport_Code' AS column_name, count(*) AS "rows", count(*) - count(Airport_Code) AS nulls, count(DISTINCT Airport_Code) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Weather_Timestamp' AS column_name, count(*) AS "rows", count(*) - count(Weather_Timestamp) AS nulls, count(DISTINCT Weather_Timestamp) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Temperature_F' AS column_name, count(*) AS "rows", count(*) - count(Temperature_F) AS nulls, count(DISTINCT Temperature_F) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Wind_Chill_F' AS column_name, count(*) AS "rows", count(*) - count(Wind_Chill_F) AS nulls, count(DISTINCT Wind_Chill_F) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Humidity_percent' AS column_name, count(*) AS "rows", count(*) - count(Humidity_percent) AS nulls, count(DISTINCT Humidity_percent) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Pressure_in' AS column_name, count(*) AS "rows", count(*) - count(Pressure_in) AS nulls, count(DISTINCT Pressure_in) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Visibility_mi' AS column_name, count(*) AS "rows", count(*) - count(Visibility_mi) AS nulls, count(DISTINCT Visibility_mi) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Wind_Direction' AS column_name, count(*) AS "rows", count(*) - count(Wind_Direction) AS nulls, count(DISTINCT Wind_Direction) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Wind_Speed_mph' AS column_name, count(*) AS "rows", count(*) - count(Wind_Speed_mph) AS nulls, count(DISTINCT Wind_Speed_mph) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Precipitation_in' AS column_name, count(*) AS "rows", count(*) - count(Precipitation_in) AS nulls, count(DISTINCT Precipitation_in) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Weather_Condition' AS column_name, count(*) AS "rows", count(*) - count(Weather_Condition) AS nulls, count(DISTINCT Weather_Condition) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Amenity' AS column_name, count(*) AS "rows", count(*) - count(Amenity) AS nulls, count(DISTINCT Amenity) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Bump' AS column_name, count(*) AS "rows", count(*) - count(Bump) AS nulls, count(DISTINCT Bump) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Crossing' AS column_name, count(*) AS "rows", count(*) - count(Crossing) AS nulls, count(DISTINCT Crossing) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Give_Way' AS column_name, count(*) AS "rows", count(*) - count(Give_Way) AS nulls, count(DISTINCT Give_Way) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Junction' AS column_name, count(*) AS "rows", count(*) - count(Junction) AS nulls, count(DISTINCT Junction) AS distinct_values FROM accident_history
UNION ALL
SELECT 'No_Exit' AS column_name, count(*) AS "rows", count(*) - count(No_Exit) AS nulls, count(DISTINCT No_Exit) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Railway' AS column_name, count(*) AS "rows", count(*) - count(Railway) AS nulls, count(DISTINCT Railway) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Roundabout' AS column_name, count(*) AS "rows", count(*) - count(Roundabout) AS nulls, count(DISTINCT Roundabout) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Station' AS column_name, count(*) AS "rows", count(*) - count(Station) AS nulls, count(DISTINCT Station) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Stop' AS column_name, count(*) AS "rows", count(*) - count(Stop) AS nulls, count(DISTINCT Stop) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Traffic_Calming' AS column_name, count(*) AS "rows", count(*) - count(Traffic_Calming) AS nulls, count(DISTINCT Traffic_Calming) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Traffic_Signal' AS column_name, count(*) AS "rows", count(*) - count(Traffic_Signal) AS nulls, count(DISTINCT Traffic_Signal) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Turning_Loop' AS column_name, count(*) AS "rows", count(*) - count(Turning_Loop) AS nulls, count(DISTINCT Turning_Loop) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Sunrise_Sunset' AS column_name, count(*) AS "rows", count(*) - count(Sunrise_Sunset) AS nulls, count(DISTINCT Sunrise_Sunset) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Civil_Twilight' AS column_name, count(*) AS "rows", count(*) - count(Civil_Twilight) AS nulls, count(DISTINCT Civil_Twilight) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Nautical_Twilight' AS column_name, count(*) AS "rows", count(*) - count(Nautical_Twilight) AS nulls, count(DISTINCT Nautical_Twilight) AS distinct_values FROM accident_history
UNION ALL
SELECT 'Astronomical_Twilight' AS column_name, count(*) AS "rows", count(*) - count(Astronomical_Twilight) AS nulls, count(DISTINCT Astronomical_Twilight) AS distinct_values FROM accident_history
)
SELECT column_name, "rows", nulls, distinct_values,
       "rows" - (SELECT count(*) FROM (SELECT DISTINCT * FROM accident_history)) AS duplicate_rows
FROM p
