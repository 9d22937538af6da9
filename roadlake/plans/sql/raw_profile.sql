-- Per raw column: rows, NULLs, legacy 'None' markers, blank text and distinct values.
WITH t AS (
  SELECT * REPLACE (strftime(timezone('UTC', ingest_time), '%Y-%m-%d %H:%M:%S.%f') AS ingest_time) FROM raw_landing
), u AS (
  UNPIVOT t ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT c.column_name, (SELECT count(*) FROM raw_landing) AS "rows",
       (SELECT count(*) FROM raw_landing) - count(u.v) AS nulls,
       count(*) FILTER (WHERE u.v = 'None') AS none_text,
       count(*) FILTER (WHERE regexp_full_match(u.v, '\s*')) AS blank,
       count(DISTINCT u.v) AS distinct_values
FROM (SELECT unnest(['ID','Source','Severity','Start_Time','End_Time','Start_Lat','Start_Lng','End_Lat','End_Lng','Distance_mi','Description','Street','City','County','State','Zipcode','Country','Timezone','Airport_Code','Weather_Timestamp','Temperature_F','Wind_Chill_F','Humidity_percent','Pressure_in','Visibility_mi','Wind_Direction','Wind_Speed_mph','Precipitation_in','Weather_Condition','Amenity','Bump','Crossing','Give_Way','Junction','No_Exit','Railway','Roundabout','Station','Stop','Traffic_Calming','Traffic_Signal','Turning_Loop','Sunrise_Sunset','Civil_Twilight','Nautical_Twilight','Astronomical_Twilight','message_id','ingest_time']) AS column_name) c
LEFT JOIN u ON u.column_name = c.column_name
GROUP BY c.column_name
