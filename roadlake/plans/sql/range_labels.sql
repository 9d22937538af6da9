-- Every incident with all seven range labels.
WITH h AS (
  SELECT ID, timezone('UTC', Start_Time) AS Start_Time,
         CAST(Precipitation_in AS DOUBLE) * 2.54::DOUBLE AS pcm,
         CAST(Humidity_percent AS DOUBLE) AS hum,
         CAST(Wind_Speed_mph AS DOUBLE) AS wind,
         (CAST(Temperature_F AS DOUBLE) - 32.0) / 1.8::DOUBLE AS tc,
         CAST(Visibility_mi AS DOUBLE) * 1.60934::DOUBLE AS vis,
         CAST(Wind_Speed_mph AS DOUBLE) * 1.60934::DOUBLE AS kmph
  FROM accident_history
)
SELECT ID, Start_Time,
  CASE
    WHEN pcm IS NULL THEN '>5.0 cm'
    WHEN pcm >= 0 AND pcm <= 0.25 THEN '0-0.25 cm'
    WHEN pcm > 0.25 AND pcm <= 0.5 THEN '0.25-0.5 cm'
    WHEN pcm > 0.5 AND pcm <= 0.75 THEN '0.5-0.75 cm'
    WHEN pcm > 0.75 AND pcm <= 1.0 THEN '0.75-1.0 cm'
    WHEN pcm > 1.0 AND pcm <= 1.25 THEN '1.0-1.25 cm'
    WHEN pcm > 1.25 AND pcm <= 1.5 THEN '1.25-1.5 cm'
    WHEN pcm > 1.5 AND pcm <= 1.75 THEN '1.5-1.75 cm'
    WHEN pcm > 1.75 AND pcm <= 2.0 THEN '1.75-2.0 cm'
    WHEN pcm > 2.0 AND pcm <= 2.25 THEN '2.0-2.25 cm'
    WHEN pcm > 2.25 AND pcm <= 2.5 THEN '2.25-2.5 cm'
    WHEN pcm > 2.5 AND pcm <= 2.75 THEN '2.5-2.75 cm'
    WHEN pcm > 2.75 AND pcm <= 3.0 THEN '2.75-3.0 cm'
    WHEN pcm > 3.0 AND pcm <= 3.25 THEN '3.0-3.25 cm'
    WHEN pcm > 3.25 AND pcm <= 3.5 THEN '3.25-3.5 cm'
    WHEN pcm > 3.5 AND pcm <= 3.75 THEN '3.5-3.75 cm'
    WHEN pcm > 3.75 AND pcm <= 4.0 THEN '3.75-4.0 cm'
    WHEN pcm > 4.0 AND pcm <= 4.25 THEN '4.0-4.25 cm'
    WHEN pcm > 4.25 AND pcm <= 4.5 THEN '4.25-4.5 cm'
    WHEN pcm > 4.5 AND pcm <= 4.75 THEN '4.5-4.75 cm'
    WHEN pcm > 4.75 AND pcm <= 5.0 THEN '4.75-5.0 cm'
          ELSE '>5.0 cm' END AS precipitation_label,
  CASE
    WHEN hum IS NULL THEN 'Unknown'
    WHEN hum >= 0 AND hum <= 10 THEN '0-10 %'
    WHEN hum > 10 AND hum <= 20 THEN '10-20 %'
    WHEN hum > 20 AND hum <= 30 THEN '20-30 %'
    WHEN hum > 30 AND hum <= 40 THEN '30-40 %'
    WHEN hum > 40 AND hum <= 50 THEN '40-50 %'
    WHEN hum > 50 AND hum <= 60 THEN '50-60 %'
    WHEN hum > 60 AND hum <= 70 THEN '60-70 %'
    WHEN hum > 70 AND hum <= 80 THEN '70-80 %'
    WHEN hum > 80 AND hum <= 90 THEN '80-90 %'
    WHEN hum > 90 AND hum <= 100 THEN '90-100 %'
          ELSE 'Unknown' END AS humidity_label,
  CASE
    WHEN wind IS NULL THEN '10+ mph'
    WHEN wind >= 0 AND wind <= 1 THEN '0-1 mph'
    WHEN wind > 1 AND wind <= 2 THEN '1-2 mph'
    WHEN wind > 2 AND wind <= 3 THEN '2-3 mph'
    WHEN wind > 3 AND wind <= 4 THEN '3-4 mph'
    WHEN wind > 4 AND wind <= 5 THEN '4-5 mph'
    WHEN wind > 5 AND wind <= 6 THEN '5-6 mph'
    WHEN wind > 6 AND wind <= 7 THEN '6-7 mph'
    WHEN wind > 7 AND wind <= 8 THEN '7-8 mph'
    WHEN wind > 8 AND wind <= 9 THEN '8-9 mph'
    WHEN wind > 9 AND wind <= 10 THEN '9-10 mph'
          ELSE '10+ mph' END AS wind_mph_label,
  CASE
    WHEN tc IS NULL THEN '+45 C'
    WHEN tc <= -20 THEN '>(-)20 C'
    WHEN tc <= -15 THEN '(-)20-(-)15 C'
    WHEN tc <= -10 THEN '(-)15-(-)10 C'
    WHEN tc <= -5 THEN '(-)10-(-)5 C'
    WHEN tc <= 0 THEN '(-)5-0 C'
    WHEN tc <= 5 THEN '0-5 C'
    WHEN tc <= 10 THEN '5-10 C'
    WHEN tc <= 15 THEN '10-15 C'
    WHEN tc <= 20 THEN '15-20 C'
    WHEN tc <= 25 THEN '20-25 C'
    WHEN tc <= 30 THEN '25-30 C'
    WHEN tc <= 35 THEN '30-35 C'
    WHEN tc <= 40 THEN '35-40 C'
    WHEN tc <= 45 THEN '40-45 C'
          ELSE '+45 C' END AS temperature_label,
  CASE
      WHEN vis IS NULL THEN 'NaN'
      WHEN vis >= 0 AND vis <= 1 THEN '0-1 km'
      WHEN vis > 1 AND vis <= 2 THEN '1-2 km'
      WHEN vis > 2 AND vis <= 3 THEN '2-3 km'
      WHEN vis > 3 AND vis <= 4 THEN '3-4 km'
      WHEN vis > 4 AND vis <= 5 THEN '4-5 km'
      WHEN vis > 5 AND vis <= 6 THEN '5-6 km'
      WHEN vis > 6 AND vis <= 7 THEN '6-7 km'
      WHEN vis > 7 AND vis <= 8 THEN '7-8 km'
      WHEN vis > 8 AND vis <= 9 THEN '8-9 km'
      WHEN vis > 9 AND vis <= 10 THEN '9-10 km'
            ELSE '+10 km' END AS visibility_label,
  CASE
    WHEN hum IS NULL THEN 'NaN'
    WHEN hum >= 0 AND hum <= 10 THEN '0-10 %'
    WHEN hum > 10 AND hum <= 20 THEN '10-20 %'
    WHEN hum > 20 AND hum <= 30 THEN '20-30 %'
    WHEN hum > 30 AND hum <= 40 THEN '30-40 %'
    WHEN hum > 40 AND hum <= 50 THEN '40-50 %'
    WHEN hum > 50 AND hum <= 60 THEN '50-60 %'
    WHEN hum > 60 AND hum <= 70 THEN '60-70 %'
    WHEN hum > 70 AND hum <= 80 THEN '70-80 %'
    WHEN hum > 80 AND hum <= 90 THEN '80-90 %'
    WHEN hum > 90 AND hum <= 100 THEN '90-100 %'
          ELSE NULL END AS humidity_nan_label,
  CASE
    WHEN kmph IS NULL THEN 'NaN'
    WHEN kmph >= 0 AND kmph <= 5 THEN '0-5 kmph'
    WHEN kmph > 5 AND kmph <= 10 THEN '5-10 kmph'
    WHEN kmph > 10 AND kmph <= 15 THEN '10-15 kmph'
    WHEN kmph > 15 AND kmph <= 20 THEN '15-20 kmph'
    WHEN kmph > 20 AND kmph <= 25 THEN '20-25 kmph'
    WHEN kmph > 25 AND kmph <= 30 THEN '25-30 kmph'
          ELSE '+30 kmph' END AS wind_kmph_label
FROM h
