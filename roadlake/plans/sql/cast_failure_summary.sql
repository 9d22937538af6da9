-- Per raw field failing in some message: failing messages and the smallest failing text.
WITH landed AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ingest_time) AS landing FROM raw_landing
), first AS (
  SELECT * FROM landed WHERE landing = 1
), typed AS (
  SELECT
    CASE WHEN ("ID" IS NOT NULL AND trim("ID") <> 'None') THEN "ID" END AS "ID",
    CASE WHEN ("Source" IS NOT NULL AND trim("Source") <> 'None') THEN "Source" END AS "Source",
    CASE WHEN ("Severity" IS NOT NULL AND trim("Severity") <> 'None') THEN CASE WHEN regexp_full_match(trim("Severity"), '[+-]?[0-9]+') THEN TRY_CAST(trim("Severity") AS BIGINT) END END AS "Severity",
    CASE WHEN ("Start_Time" IS NOT NULL AND trim("Start_Time") <> 'None') THEN CASE WHEN regexp_full_match(trim("Start_Time"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim("Start_Time"), 'T', ' ') AS TIMESTAMP) END END AS "Start_Time",
    CASE WHEN ("End_Time" IS NOT NULL AND trim("End_Time") <> 'None') THEN CASE WHEN regexp_full_match(trim("End_Time"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim("End_Time"), 'T', ' ') AS TIMESTAMP) END END AS "End_Time",
    CASE WHEN ("Start_Lat" IS NOT NULL AND trim("Start_Lat") <> 'None') THEN CASE WHEN regexp_full_match(trim("Start_Lat"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Start_Lat") AS DECIMAL(38,9)) END END AS "Start_Lat",
    CASE WHEN ("Start_Lng" IS NOT NULL AND trim("Start_Lng") <> 'None') THEN CASE WHEN regexp_full_match(trim("Start_Lng"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Start_Lng") AS DECIMAL(38,9)) END END AS "Start_Lng",
    CASE WHEN ("End_Lat" IS NOT NULL AND trim("End_Lat") <> 'None') THEN CASE WHEN regexp_full_match(trim("End_Lat"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("End_Lat") AS DECIMAL(38,9)) END END AS "End_Lat",
    CASE WHEN ("End_Lng" IS NOT NULL AND trim("End_Lng") <> 'None') THEN CASE WHEN regexp_full_match(trim("End_Lng"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("End_Lng") AS DECIMAL(38,9)) END END AS "End_Lng",
    CASE WHEN ("Distance_mi" IS NOT NULL AND trim("Distance_mi") <> 'None') THEN CASE WHEN regexp_full_match(trim("Distance_mi"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Distance_mi") AS DECIMAL(38,9)) END END AS "Distance_mi",
    CASE WHEN ("Description" IS NOT NULL AND trim("Description") <> 'None') THEN "Description" END AS "Description",
    CASE WHEN ("Street" IS NOT NULL AND trim("Street") <> 'None') THEN "Street" END AS "Street",
    CASE WHEN ("City" IS NOT NULL AND trim("City") <> 'None') THEN "City" END AS "City",
    CASE WHEN ("County" IS NOT NULL AND trim("County") <> 'None') THEN "County" END AS "County",
    CASE WHEN ("State" IS NOT NULL AND trim("State") <> 'None') THEN "State" END AS "State",
    CASE WHEN ("Zipcode" IS NOT NULL AND trim("Zipcode") <> 'None') THEN "Zipcode" END AS "Zipcode",
    CASE WHEN ("Country" IS NOT NULL AND trim("Country") <> 'None') THEN "Country" END AS "Country",
    CASE WHEN ("Timezone" IS NOT NULL AND trim("Timezone") <> 'None') THEN "Timezone" END AS "Timezone",
    CASE WHEN ("Airport_Code" IS NOT NULL AND trim("Airport_Code") <> 'None') THEN "Airport_Code" END AS "Airport_Code",
    CASE WHEN ("Weather_Timestamp" IS NOT NULL AND trim("Weather_Timestamp") <> 'None') THEN CASE WHEN regexp_full_match(trim("Weather_Timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim("Weather_Timestamp"), 'T', ' ') AS TIMESTAMP) END END AS "Weather_Timestamp",
    CASE WHEN ("Temperature_F" IS NOT NULL AND trim("Temperature_F") <> 'None') THEN CASE WHEN regexp_full_match(trim("Temperature_F"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Temperature_F") AS DECIMAL(38,9)) END END AS "Temperature_F",
    CASE WHEN ("Wind_Chill_F" IS NOT NULL AND trim("Wind_Chill_F") <> 'None') THEN CASE WHEN regexp_full_match(trim("Wind_Chill_F"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Wind_Chill_F") AS DECIMAL(38,9)) END END AS "Wind_Chill_F",
    CASE WHEN ("Humidity_percent" IS NOT NULL AND trim("Humidity_percent") <> 'None') THEN CASE WHEN regexp_full_match(trim("Humidity_percent"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Humidity_percent") AS DECIMAL(38,9)) END END AS "Humidity_percent",
    CASE WHEN ("Pressure_in" IS NOT NULL AND trim("Pressure_in") <> 'None') THEN CASE WHEN regexp_full_match(trim("Pressure_in"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Pressure_in") AS DECIMAL(38,9)) END END AS "Pressure_in",
    CASE WHEN ("Visibility_mi" IS NOT NULL AND trim("Visibility_mi") <> 'None') THEN CASE WHEN regexp_full_match(trim("Visibility_mi"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Visibility_mi") AS DECIMAL(38,9)) END END AS "Visibility_mi",
    CASE WHEN ("Wind_Direction" IS NOT NULL AND trim("Wind_Direction") <> 'None') THEN "Wind_Direction" END AS "Wind_Direction",
    CASE WHEN ("Wind_Speed_mph" IS NOT NULL AND trim("Wind_Speed_mph") <> 'None') THEN CASE WHEN regexp_full_match(trim("Wind_Speed_mph"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Wind_Speed_mph") AS DECIMAL(38,9)) END END AS "Wind_Speed_mph",
    CASE WHEN ("Precipitation_in" IS NOT NULL AND trim("Precipitation_in") <> 'None') THEN CASE WHEN regexp_full_match(trim("Precipitation_in"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Precipitation_in") AS DECIMAL(38,9)) END END AS "Precipitation_in",
    CASE WHEN ("Weather_Condition" IS NOT NULL AND trim("Weather_Condition") <> 'None') THEN "Weather_Condition" END AS "Weather_Condition",
    CASE WHEN ("Amenity" IS NOT NULL AND trim("Amenity") <> 'None') THEN CASE WHEN lower(trim("Amenity")) IN ('true', 'false') THEN lower(trim("Amenity")) = 'true' END END AS "Amenity",
    CASE WHEN ("Bump" IS NOT NULL AND trim("Bump") <> 'None') THEN CASE WHEN lower(trim("Bump")) IN ('true', 'false') THEN lower(trim("Bump")) = 'true' END END AS "Bump",
    CASE WHEN ("Crossing" IS NOT NULL AND trim("Crossing") <> 'None') THEN CASE WHEN lower(trim("Crossing")) IN ('true', 'false') THEN lower(trim("Crossing")) = 'true' END END AS "Crossing",
    CASE WHEN ("Give_Way" IS NOT NULL AND trim("Give_Way") <> 'None') THEN CASE WHEN lower(trim("Give_Way")) IN ('true', 'false') THEN lower(trim("Give_Way")) = 'true' END END AS "Give_Way",
    CASE WHEN ("Junction" IS NOT NULL AND trim("Junction") <> 'None') THEN CASE WHEN lower(trim("Junction")) IN ('true', 'false') THEN lower(trim("Junction")) = 'true' END END AS "Junction",
    CASE WHEN ("No_Exit" IS NOT NULL AND trim("No_Exit") <> 'None') THEN CASE WHEN lower(trim("No_Exit")) IN ('true', 'false') THEN lower(trim("No_Exit")) = 'true' END END AS "No_Exit",
    CASE WHEN ("Railway" IS NOT NULL AND trim("Railway") <> 'None') THEN CASE WHEN lower(trim("Railway")) IN ('true', 'false') THEN lower(trim("Railway")) = 'true' END END AS "Railway",
    CASE WHEN ("Roundabout" IS NOT NULL AND trim("Roundabout") <> 'None') THEN CASE WHEN lower(trim("Roundabout")) IN ('true', 'false') THEN lower(trim("Roundabout")) = 'true' END END AS "Roundabout",
    CASE WHEN ("Station" IS NOT NULL AND trim("Station") <> 'None') THEN CASE WHEN lower(trim("Station")) IN ('true', 'false') THEN lower(trim("Station")) = 'true' END END AS "Station",
    CASE WHEN ("Stop" IS NOT NULL AND trim("Stop") <> 'None') THEN CASE WHEN lower(trim("Stop")) IN ('true', 'false') THEN lower(trim("Stop")) = 'true' END END AS "Stop",
    CASE WHEN ("Traffic_Calming" IS NOT NULL AND trim("Traffic_Calming") <> 'None') THEN CASE WHEN lower(trim("Traffic_Calming")) IN ('true', 'false') THEN lower(trim("Traffic_Calming")) = 'true' END END AS "Traffic_Calming",
    CASE WHEN ("Traffic_Signal" IS NOT NULL AND trim("Traffic_Signal") <> 'None') THEN CASE WHEN lower(trim("Traffic_Signal")) IN ('true', 'false') THEN lower(trim("Traffic_Signal")) = 'true' END END AS "Traffic_Signal",
    CASE WHEN ("Turning_Loop" IS NOT NULL AND trim("Turning_Loop") <> 'None') THEN CASE WHEN lower(trim("Turning_Loop")) IN ('true', 'false') THEN lower(trim("Turning_Loop")) = 'true' END END AS "Turning_Loop",
    CASE WHEN ("Sunrise_Sunset" IS NOT NULL AND trim("Sunrise_Sunset") <> 'None') THEN "Sunrise_Sunset" END AS "Sunrise_Sunset",
    CASE WHEN ("Civil_Twilight" IS NOT NULL AND trim("Civil_Twilight") <> 'None') THEN "Civil_Twilight" END AS "Civil_Twilight",
    CASE WHEN ("Nautical_Twilight" IS NOT NULL AND trim("Nautical_Twilight") <> 'None') THEN "Nautical_Twilight" END AS "Nautical_Twilight",
    CASE WHEN ("Astronomical_Twilight" IS NOT NULL AND trim("Astronomical_Twilight") <> 'None') THEN "Astronomical_Twilight" END AS "Astronomical_Twilight",
    message_id, ingest_time,
    list_filter([
      CASE WHEN (("Severity" IS NOT NULL AND trim("Severity") <> 'None') AND (CASE WHEN regexp_full_match(trim("Severity"), '[+-]?[0-9]+') THEN TRY_CAST(trim("Severity") AS BIGINT) END) IS NULL) THEN 'Severity' END,
      CASE WHEN (("Start_Time" IS NOT NULL AND trim("Start_Time") <> 'None') AND (CASE WHEN regexp_full_match(trim("Start_Time"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim("Start_Time"), 'T', ' ') AS TIMESTAMP) END) IS NULL) THEN 'Start_Time' END,
      CASE WHEN (("End_Time" IS NOT NULL AND trim("End_Time") <> 'None') AND (CASE WHEN regexp_full_match(trim("End_Time"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim("End_Time"), 'T', ' ') AS TIMESTAMP) END) IS NULL) THEN 'End_Time' END,
      CASE WHEN (("Start_Lat" IS NOT NULL AND trim("Start_Lat") <> 'None') AND (CASE WHEN regexp_full_match(trim("Start_Lat"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Start_Lat") AS DECIMAL(38,9)) END) IS NULL) THEN 'Start_Lat' END,
      CASE WHEN (("Start_Lng" IS NOT NULL AND trim("Start_Lng") <> 'None') AND (CASE WHEN regexp_full_match(trim("Start_Lng"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Start_Lng") AS DECIMAL(38,9)) END) IS NULL) THEN 'Start_Lng' END,
      CASE WHEN (("End_Lat" IS NOT NULL AND trim("End_Lat") <> 'None') AND (CASE WHEN regexp_full_match(trim("End_Lat"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("End_Lat") AS DECIMAL(38,9)) END) IS NULL) THEN 'End_Lat' END,
      CASE WHEN (("End_Lng" IS NOT NULL AND trim("End_Lng") <> 'None') AND (CASE WHEN regexp_full_match(trim("End_Lng"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("End_Lng") AS DECIMAL(38,9)) END) IS NULL) THEN 'End_Lng' END,
      CASE WHEN (("Distance_mi" IS NOT NULL AND trim("Distance_mi") <> 'None') AND (CASE WHEN regexp_full_match(trim("Distance_mi"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Distance_mi") AS DECIMAL(38,9)) END) IS NULL) THEN 'Distance_mi' END,
      CASE WHEN (("Weather_Timestamp" IS NOT NULL AND trim("Weather_Timestamp") <> 'None') AND (CASE WHEN regexp_full_match(trim("Weather_Timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(trim("Weather_Timestamp"), 'T', ' ') AS TIMESTAMP) END) IS NULL) THEN 'Weather_Timestamp' END,
      CASE WHEN (("Temperature_F" IS NOT NULL AND trim("Temperature_F") <> 'None') AND (CASE WHEN regexp_full_match(trim("Temperature_F"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Temperature_F") AS DECIMAL(38,9)) END) IS NULL) THEN 'Temperature_F' END,
      CASE WHEN (("Wind_Chill_F" IS NOT NULL AND trim("Wind_Chill_F") <> 'None') AND (CASE WHEN regexp_full_match(trim("Wind_Chill_F"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Wind_Chill_F") AS DECIMAL(38,9)) END) IS NULL) THEN 'Wind_Chill_F' END,
      CASE WHEN (("Humidity_percent" IS NOT NULL AND trim("Humidity_percent") <> 'None') AND (CASE WHEN regexp_full_match(trim("Humidity_percent"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Humidity_percent") AS DECIMAL(38,9)) END) IS NULL) THEN 'Humidity_percent' END,
      CASE WHEN (("Pressure_in" IS NOT NULL AND trim("Pressure_in") <> 'None') AND (CASE WHEN regexp_full_match(trim("Pressure_in"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Pressure_in") AS DECIMAL(38,9)) END) IS NULL) THEN 'Pressure_in' END,
      CASE WHEN (("Visibility_mi" IS NOT NULL AND trim("Visibility_mi") <> 'None') AND (CASE WHEN regexp_full_match(trim("Visibility_mi"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Visibility_mi") AS DECIMAL(38,9)) END) IS NULL) THEN 'Visibility_mi' END,
      CASE WHEN (("Wind_Speed_mph" IS NOT NULL AND trim("Wind_Speed_mph") <> 'None') AND (CASE WHEN regexp_full_match(trim("Wind_Speed_mph"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Wind_Speed_mph") AS DECIMAL(38,9)) END) IS NULL) THEN 'Wind_Speed_mph' END,
      CASE WHEN (("Precipitation_in" IS NOT NULL AND trim("Precipitation_in") <> 'None') AND (CASE WHEN regexp_full_match(trim("Precipitation_in"), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim("Precipitation_in") AS DECIMAL(38,9)) END) IS NULL) THEN 'Precipitation_in' END,
      CASE WHEN (("Amenity" IS NOT NULL AND trim("Amenity") <> 'None') AND (CASE WHEN lower(trim("Amenity")) IN ('true', 'false') THEN lower(trim("Amenity")) = 'true' END) IS NULL) THEN 'Amenity' END,
      CASE WHEN (("Bump" IS NOT NULL AND trim("Bump") <> 'None') AND (CASE WHEN lower(trim("Bump")) IN ('true', 'false') THEN lower(trim("Bump")) = 'true' END) IS NULL) THEN 'Bump' END,
      CASE WHEN (("Crossing" IS NOT NULL AND trim("Crossing") <> 'None') AND (CASE WHEN lower(trim("Crossing")) IN ('true', 'false') THEN lower(trim("Crossing")) = 'true' END) IS NULL) THEN 'Crossing' END,
      CASE WHEN (("Give_Way" IS NOT NULL AND trim("Give_Way") <> 'None') AND (CASE WHEN lower(trim("Give_Way")) IN ('true', 'false') THEN lower(trim("Give_Way")) = 'true' END) IS NULL) THEN 'Give_Way' END,
      CASE WHEN (("Junction" IS NOT NULL AND trim("Junction") <> 'None') AND (CASE WHEN lower(trim("Junction")) IN ('true', 'false') THEN lower(trim("Junction")) = 'true' END) IS NULL) THEN 'Junction' END,
      CASE WHEN (("No_Exit" IS NOT NULL AND trim("No_Exit") <> 'None') AND (CASE WHEN lower(trim("No_Exit")) IN ('true', 'false') THEN lower(trim("No_Exit")) = 'true' END) IS NULL) THEN 'No_Exit' END,
      CASE WHEN (("Railway" IS NOT NULL AND trim("Railway") <> 'None') AND (CASE WHEN lower(trim("Railway")) IN ('true', 'false') THEN lower(trim("Railway")) = 'true' END) IS NULL) THEN 'Railway' END,
      CASE WHEN (("Roundabout" IS NOT NULL AND trim("Roundabout") <> 'None') AND (CASE WHEN lower(trim("Roundabout")) IN ('true', 'false') THEN lower(trim("Roundabout")) = 'true' END) IS NULL) THEN 'Roundabout' END,
      CASE WHEN (("Station" IS NOT NULL AND trim("Station") <> 'None') AND (CASE WHEN lower(trim("Station")) IN ('true', 'false') THEN lower(trim("Station")) = 'true' END) IS NULL) THEN 'Station' END,
      CASE WHEN (("Stop" IS NOT NULL AND trim("Stop") <> 'None') AND (CASE WHEN lower(trim("Stop")) IN ('true', 'false') THEN lower(trim("Stop")) = 'true' END) IS NULL) THEN 'Stop' END,
      CASE WHEN (("Traffic_Calming" IS NOT NULL AND trim("Traffic_Calming") <> 'None') AND (CASE WHEN lower(trim("Traffic_Calming")) IN ('true', 'false') THEN lower(trim("Traffic_Calming")) = 'true' END) IS NULL) THEN 'Traffic_Calming' END,
      CASE WHEN (("Traffic_Signal" IS NOT NULL AND trim("Traffic_Signal") <> 'None') AND (CASE WHEN lower(trim("Traffic_Signal")) IN ('true', 'false') THEN lower(trim("Traffic_Signal")) = 'true' END) IS NULL) THEN 'Traffic_Signal' END,
      CASE WHEN (("Turning_Loop" IS NOT NULL AND trim("Turning_Loop") <> 'None') AND (CASE WHEN lower(trim("Turning_Loop")) IN ('true', 'false') THEN lower(trim("Turning_Loop")) = 'true' END) IS NULL) THEN 'Turning_Loop' END
    ], lambda x: x IS NOT NULL) AS reject_columns
  FROM first
), curated AS (
  SELECT *, CAST("Start_Time" AS DATE) AS "Date" FROM typed
), failing AS (
  SELECT t.message_id, unnest(t.reject_columns) AS field FROM typed t
), raw_text AS (
  UNPIVOT (SELECT * EXCLUDE (landing, ingest_time) FROM first) ON COLUMNS(* EXCLUDE (message_id)) INTO NAME field VALUE raw
)
SELECT f.field, count(DISTINCT f.message_id) AS failures, min(r.raw COLLATE "binary") AS example
FROM failing f JOIN raw_text r ON r.message_id = f.message_id AND r.field = f.field
GROUP BY f.field
