-- Per source and arrival day: vital ranges and likely Fahrenheit temperatures.
SELECT source, year, month, day, count(*) AS readings,
       min(heart_rate) AS min_heart_rate, max(heart_rate) AS max_heart_rate,
       min(blood_pressure_systolic) AS min_systolic, max(blood_pressure_systolic) AS max_systolic,
       min(blood_pressure_diastolic) AS min_diastolic, max(blood_pressure_diastolic) AS max_diastolic,
       min(temperature_celsius) AS min_temperature, max(temperature_celsius) AS max_temperature,
       min(oxygen_saturation) AS min_oxygen, max(oxygen_saturation) AS max_oxygen,
       count(*) FILTER (WHERE temperature_celsius > 45) AS fahrenheit_suspects
FROM curated_vitals GROUP BY ALL
