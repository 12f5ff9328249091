-- Per pseudonym and UTC event date: count and vital summaries.
SELECT patient_id_hash, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(*) AS readings,
       avg(heart_rate) AS mean_heart_rate, min(heart_rate) AS min_heart_rate, max(heart_rate) AS max_heart_rate,
       avg(blood_pressure_systolic) AS mean_systolic, avg(blood_pressure_diastolic) AS mean_diastolic
FROM curated_vitals WHERE patient_id_hash IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
