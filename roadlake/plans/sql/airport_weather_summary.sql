-- Weather reported by each airport station.
SELECT Airport_Code, State, count(*) AS incidents,
       avg((CAST(Temperature_F AS DOUBLE) - 32.0) / 1.8::DOUBLE) AS mean_temperature_c,
       avg(CAST(Visibility_mi AS DOUBLE) * 1.60934::DOUBLE) AS mean_visibility_km,
       count(*) FILTER (WHERE Weather_Timestamp IS NULL) AS missing_weather
FROM accident_history WHERE Airport_Code IS NOT NULL GROUP BY ALL
