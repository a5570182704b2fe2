-- Recorded 2023 treatment starts by initiation band, sex and binary route.
WITH
pa0 AS (
    SELECT patientid, regnum AS id, regdate, deathdate, arvdate, transferid, regionid, genderid, birthdate,
           CASE WHEN genderid = 4 THEN 'M' WHEN genderid IS NOT NULL THEN 'F' END AS sex, CASE WHEN genderid = 4 THEN 'M' WHEN genderid = 5 THEN 'F' END AS sex_strict, CAST(2023 - year(birthdate) AS INTEGER) AS age
    FROM patient WHERE regnum IS NOT NULL
),
pa AS (
    SELECT *, CASE WHEN transferid IS NULL THEN 'OTHER' WHEN transferid = 47 THEN 'IDU' WHEN transferid = 48 AND sex = 'M' THEN 'MHETERO' WHEN transferid = 48 AND sex = 'F' THEN 'FHETERO' WHEN transferid = 49 THEN 'HOMO' WHEN transferid IN (50, 51, 52) THEN 'OTHER' END AS route, CASE WHEN age < 15 THEN '<15' WHEN age >= 15 THEN sex || '15+' END AS band_coarse FROM pa0
)
SELECT CASE WHEN age < 5 THEN '<5' WHEN age < 15 THEN '5-15' WHEN age >= 15 THEN '15+' END AS agrg, sex,
       CASE WHEN transferid = 47 THEN 'IDU' WHEN transferid IS NOT NULL THEN 'OTHER' END AS route, count(*) AS n
FROM pa WHERE year(arvdate) = 2023 GROUP BY ALL
