-- New registrations of 2023: total, by strict sex, by five-year band.
WITH
pa0 AS (
    SELECT patientid, regnum AS id, regdate, deathdate, arvdate, transferid, regionid, genderid, birthdate,
           CASE WHEN genderid = 4 THEN 'M' WHEN genderid IS NOT NULL THEN 'F' END AS sex, CASE WHEN genderid = 4 THEN 'M' WHEN genderid = 5 THEN 'F' END AS sex_strict, CAST(2023 - year(birthdate) AS INTEGER) AS age
    FROM patient WHERE regnum IS NOT NULL
),
pa AS (
    SELECT *, CASE WHEN transferid IS NULL THEN 'OTHER' WHEN transferid = 47 THEN 'IDU' WHEN transferid = 48 AND sex = 'M' THEN 'MHETERO' WHEN transferid = 48 AND sex = 'F' THEN 'FHETERO' WHEN transferid = 49 THEN 'HOMO' WHEN transferid IN (50, 51, 52) THEN 'OTHER' END AS route, CASE WHEN age < 15 THEN '<15' WHEN age >= 15 THEN sex || '15+' END AS band_coarse FROM pa0
),
new AS (SELECT * FROM pa WHERE year(regdate) = 2023),
nb AS (SELECT *, sex_strict || (CASE WHEN age < 5 THEN '<5' WHEN age < 10 THEN '5-9' WHEN age < 15 THEN '10-14' WHEN age < 20 THEN '15 - 19' WHEN age < 25 THEN '20 - 24' WHEN age < 30 THEN '25 - 29' WHEN age < 35 THEN '30 - 34' WHEN age < 40 THEN '35 - 40' WHEN age < 45 THEN '40 - 44' WHEN age < 50 THEN '45 - 49' WHEN age >= 50 THEN '50+' END) AS band5 FROM new)
SELECT 'total' AS breakdown, 'all' AS level, count(*) AS n FROM nb
UNION ALL SELECT 'sex', sex_strict, count(*) FROM nb GROUP BY sex_strict
UNION ALL SELECT 'band5', band5, count(*) FROM nb GROUP BY band5
