-- Days from registration to first visit for 2023 registrations.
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
av AS (
    SELECT p.regnum AS id, v.visitdate AS vdate, v.patstatustid AS vstatus
    FROM visit v JOIN patient p ON v.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND v.patstatustid IS NOT NULL AND v.patstatustid <> 251
),
fv AS (
    SELECT id, vdate AS first_vdate FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY vdate ASC NULLS LAST, vstatus ASC) AS rn FROM av
    ) WHERE rn = 1
),
d AS (SELECT new.patientid, date_diff('day', new.regdate, fv.first_vdate) AS delay FROM new JOIN fv ON fv.id = new.id)
SELECT 'total' AS breakdown, 'all' AS level, count(*) AS n FROM d
UNION ALL SELECT 'days', CAST(delay AS VARCHAR), count(*) FROM d GROUP BY delay
UNION ALL SELECT 'class', CASE WHEN delay <= 90 THEN '3 month' WHEN delay > 90 THEN '3M+' END, count(*) FROM d GROUP BY 2
