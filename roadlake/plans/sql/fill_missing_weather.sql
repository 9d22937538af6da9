-- Looks up each missing reading among all reports of the station.
WITH filled AS (
SELECT h.ID, h.Start_Time,
  coalesce(h.Temperature_F, (
    SELECT arg_min(r.Temperature_F, (abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)), r.Weather_Timestamp, r.Temperature_F))
    FROM accident_history r WHERE r.Airport_Code = h.Airport_Code AND r.Temperature_F IS NOT NULL
      AND abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)) <= 3600000000)) AS Temperature_F,
  coalesce(h.Wind_Chill_F, (
    SELECT arg_min(r.Wind_Chill_F, (abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)), r.Weather_Timestamp, r.Wind_Chill_F))
    FROM accident_history r WHERE r.Airport_Code = h.Airport_Code AND r.Wind_Chill_F IS NOT NULL
      AND abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)) <= 3600000000)) AS Wind_Chill_F,
  coalesce(h.Humidity_percent, (
    SELECT arg_min(r.Humidity_percent, (abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)), r.Weather_Timestamp, r.Humidity_percent))
    FROM accident_history r WHERE r.Airport_Code = h.Airport_Code AND r.Humidity_percent IS NOT NULL
      AND abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)) <= 3600000000)) AS Humidity_percent,
  coalesce(h.Pressure_in, (
    SELECT arg_min(r.Pressure_in, (abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)), r.Weather_Timestamp, r.Pressure_in))
    FROM accident_history r WHERE r.Airport_Code = h.Airport_Code AND r.Pressure_in IS NOT NULL
      AND abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)) <= 3600000000)) AS Pressure_in,
  coalesce(h.Visibility_mi, (
    SELECT arg_min(r.Visibility_mi, (abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)), r.Weather_Timestamp, r.Visibility_mi))
    FROM accident_history r WHERE r.Airport_Code = h.Airport_Code AND r.Visibility_mi IS NOT NULL
      AND abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)) <= 3600000000)) AS Visibility_mi,
  coalesce(h.Wind_Speed_mph, (
    SELECT arg_min(r.Wind_Speed_mph, (abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)), r.Weather_Timestamp, r.Wind_Speed_mph))
    FROM accident_history r WHERE r.Airport_Code = h.Airport_Code AND r.Wind_Speed_mph IS NOT NULL
      AND abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)) <= 3600000000)) AS Wind_Speed_mph,
  coalesce(h.Precipitation_in, (
    SELECT arg_min(r.Precipitation_in, (abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)), r.Weather_Timestamp, r.Precipitation_in))
    FROM accident_history r WHERE r.Airport_Code = h.Airport_Code AND r.Precipitation_in IS NOT NULL
      AND abs(epoch_us(r.Weather_Timestamp) - epoch_us(h.Start_Time)) <= 3600000000)) AS Precipitation_in,
  h.Temperature_F IS NULL AS no_Temperature_F,
  h.Wind_Chill_F IS NULL AS no_Wind_Chill_F,
  h.Humidity_percent IS NULL AS no_Humidity_percent,
  h.Pressure_in IS NULL AS no_Pressure_in,
  h.Visibility_mi IS NULL AS no_Visibility_mi,
  h.Wind_Speed_mph IS NULL AS no_Wind_Speed_mph,
  h.Precipitation_in IS NULL AS no_Precipitation_in
FROM accident_history h)
SELECT ID, Start_Time, Temperature_F, Wind_Chill_F, Humidity_percent, Pressure_in, Visibility_mi, Wind_Speed_mph, Precipitation_in,
  list_filter([CASE WHEN no_Temperature_F AND Temperature_F IS NOT NULL THEN 'Temperature_F' END,
    CASE WHEN no_Wind_Chill_F AND Wind_Chill_F IS NOT NULL THEN 'Wind_Chill_F' END,
    CASE WHEN no_Humidity_percent AND Humidity_percent IS NOT NULL THEN 'Humidity_percent' END,
    CASE WHEN no_Pressure_in AND Pressure_in IS NOT NULL THEN 'Pressure_in' END,
    CASE WHEN no_Visibility_mi AND Visibility_mi IS NOT NULL THEN 'Visibility_mi' END,
    CASE WHEN no_Wind_Speed_mph AND Wind_Speed_mph IS NOT NULL THEN 'Wind_Speed_mph' END,
    CASE WHEN no_Precipitation_in AND Precipitation_in IS NOT NULL THEN 'Precipitation_in' END], lambda x: x IS NOT NULL) AS filled
FROM filled
