-- Per-incident date, hour, address and metric units.
SELECT ID, timezone('UTC', Start_Time) AS Start_Time,
       CAST(timezone('UTC', Start_Time) AS DATE) AS "Date",
       CAST(hour(timezone('UTC', Start_Time)) AS INTEGER) AS "Hour",
       concat_ws(', ', City, County, State, Country) AS Address,
       CAST(Visibility_mi AS DOUBLE) * 1.60934::DOUBLE AS visibility_km,
       CAST(Wind_Speed_mph AS DOUBLE) * 1.60934::DOUBLE AS wind_kmph,
       (CAST(Temperature_F AS DOUBLE) - 32.0) / 1.8::DOUBLE AS temperature_c,
       CAST(Precipitation_in AS DOUBLE) * 2.54::DOUBLE AS precipitation_cm
FROM accident_history
