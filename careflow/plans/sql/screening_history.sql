-- First positive screening per patient and type, and the last negative strictly before it.
WITH
s AS (
    SELECT DISTINCT p.regnum, s.screeningdate AS scrd, s.result, s.vaccinationid
    FROM patient p JOIN visit v ON v.patientid = p.patientid
    JOIN visitscreening s ON s.visitid = v.visitid JOIN codebook c ON c.codeid = s.vaccinationid
),
k AS (
    SELECT regnum, vaccinationid, scrd,
           CASE WHEN lower(trim(result)) IN ('positive', 'pos', 'положительный') THEN 'positive'
                WHEN lower(trim(result)) IN ('negative', 'neg', 'отрицательный') THEN 'negative'
                ELSE 'other' END AS cls
    FROM s WHERE regnum IS NOT NULL AND scrd IS NOT NULL
),
f AS (SELECT regnum, vaccinationid, min(scrd) AS first_positive FROM k WHERE cls = 'positive' GROUP BY ALL)
SELECT f.regnum, f.vaccinationid, f.first_positive,
       max(k.scrd) AS last_negative_before,
       date_diff('day', max(k.scrd), f.first_positive) AS window_days
FROM f LEFT JOIN k ON k.regnum = f.regnum AND k.vaccinationid = f.vaccinationid
                  AND k.cls = 'negative' AND k.scrd < f.first_positive
GROUP BY f.regnum, f.vaccinationid, f.first_positive
