-- Implausible readings per measure and state.
WITH v AS (
  SELECT State, 'Temperature_F' AS measure FROM accident_history WHERE Temperature_F < -60 OR Temperature_F > 140
  UNION ALL SELECT State, 'Wind_Chill_F' FROM accident_history WHERE Wind_Chill_F < -90 OR Wind_Chill_F > 140
  UNION ALL SELECT State, 'Humidity_percent' FROM accident_history WHERE Humidity_percent < 0 OR Humidity_percent > 100
  UNION ALL SELECT State, 'Pressure_in' FROM accident_history WHERE Pressure_in < 20 OR Pressure_in > 32
  UNION ALL SELECT State, 'Visibility_mi' FROM accident_history WHERE Visibility_mi < 0 OR Visibility_mi > 100
  UNION ALL SELECT State, 'Wind_Speed_mph' FROM accident_history WHERE Wind_Speed_mph < 0 OR Wind_Speed_mph > 200
  UNION ALL SELECT State, 'Precipitation_in' FROM accident_history WHERE Precipitation_in < 0 OR Precipitation_in > 20
  UNION ALL SELECT State, 'Distance_mi' FROM accident_history WHERE Distance_mi < 0 OR Distance_mi > 500
  UNION ALL SELECT State, 'End_Time' FROM accident_history WHERE End_Time < Start_Time
)
SELECT measure, State, count(*) AS violations FROM v GROUP BY ALL
