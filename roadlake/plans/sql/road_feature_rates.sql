-- Per road-feature flag: set, unset, unknown, and severe share when set.
SELECT 'Amenity' AS feature, count(*) FILTER (WHERE Amenity) AS true_count,
       count(*) FILTER (WHERE NOT Amenity) AS false_count, count(*) FILTER (WHERE Amenity IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Amenity) > 0
            THEN CAST(count(*) FILTER (WHERE Amenity AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Amenity) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Bump' AS feature, count(*) FILTER (WHERE Bump) AS true_count,
       count(*) FILTER (WHERE NOT Bump) AS false_count, count(*) FILTER (WHERE Bump IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Bump) > 0
            THEN CAST(count(*) FILTER (WHERE Bump AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Bump) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Crossing' AS feature, count(*) FILTER (WHERE Crossing) AS true_count,
       count(*) FILTER (WHERE NOT Crossing) AS false_count, count(*) FILTER (WHERE Crossing IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Crossing) > 0
            THEN CAST(count(*) FILTER (WHERE Crossing AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Crossing) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Give_Way' AS feature, count(*) FILTER (WHERE Give_Way) AS true_count,
       count(*) FILTER (WHERE NOT Give_Way) AS false_count, count(*) FILTER (WHERE Give_Way IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Give_Way) > 0
            THEN CAST(count(*) FILTER (WHERE Give_Way AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Give_Way) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Junction' AS feature, count(*) FILTER (WHERE Junction) AS true_count,
       count(*) FILTER (WHERE NOT Junction) AS false_count, count(*) FILTER (WHERE Junction IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Junction) > 0
            THEN CAST(count(*) FILTER (WHERE Junction AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Junction) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'No_Exit' AS feature, count(*) FILTER (WHERE No_Exit) AS true_count,
       count(*) FILTER (WHERE NOT No_Exit) AS false_count, count(*) FILTER (WHERE No_Exit IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE No_Exit) > 0
            THEN CAST(count(*) FILTER (WHERE No_Exit AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE No_Exit) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Railway' AS feature, count(*) FILTER (WHERE Railway) AS true_count,
       count(*) FILTER (WHERE NOT Railway) AS false_count, count(*) FILTER (WHERE Railway IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Railway) > 0
            THEN CAST(count(*) FILTER (WHERE Railway AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Railway) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Roundabout' AS feature, count(*) FILTER (WHERE Roundabout) AS true_count,
       count(*) FILTER (WHERE NOT Roundabout) AS false_count, count(*) FILTER (WHERE Roundabout IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Roundabout) > 0
            THEN CAST(count(*) FILTER (WHERE Roundabout AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Roundabout) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Station' AS feature, count(*) FILTER (WHERE Station) AS true_count,
       count(*) FILTER (WHERE NOT Station) AS false_count, count(*) FILTER (WHERE Station IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Station) > 0
            THEN CAST(count(*) FILTER (WHERE Station AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Station) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Stop' AS feature, count(*) FILTER (WHERE Stop) AS true_count,
       count(*) FILTER (WHERE NOT Stop) AS false_count, count(*) FILTER (WHERE Stop IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Stop) > 0
            THEN CAST(count(*) FILTER (WHERE Stop AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Stop) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Traffic_Calming' AS feature, count(*) FILTER (WHERE Traffic_Calming) AS true_count,
       count(*) FILTER (WHERE NOT Traffic_Calming) AS false_count, count(*) FILTER (WHERE Traffic_Calming IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Traffic_Calming) > 0
            THEN CAST(count(*) FILTER (WHERE Traffic_Calming AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Traffic_Calming) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Traffic_Signal' AS feature, count(*) FILTER (WHERE Traffic_Signal) AS true_count,
       count(*) FILTER (WHERE NOT Traffic_Signal) AS false_count, count(*) FILTER (WHERE Traffic_Signal IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Traffic_Signal) > 0
            THEN CAST(count(*) FILTER (WHERE Traffic_Signal AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Traffic_Signal) END AS severe_when_true
FROM accident_history
UNION ALL
SELECT 'Turning_Loop' AS feature, count(*) FILTER (WHERE Turning_Loop) AS true_count,
       count(*) FILTER (WHERE NOT Turning_Loop) AS false_count, count(*) FILTER (WHERE Turning_Loop IS NULL) AS null_count,
       CASE WHEN count(*) FILTER (WHERE Turning_Loop) > 0
            THEN CAST(count(*) FILTER (WHERE Turning_Loop AND Severity >= 3) AS DOUBLE) / count(*) FILTER (WHERE Turning_Loop) END AS severe_when_true
FROM accident_history
