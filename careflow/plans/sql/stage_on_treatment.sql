-- Stage breakdown of treated patients from the roster and from dispensings.
WITH
pa0 AS (
    SELECT patientid, regnum AS id, regdate, deathdate, arvdate, transferid, regionid, genderid, birthdate,
           CASE WHEN genderid = 4 THEN 'M' WHEN genderid IS NOT NULL THEN 'F' END AS sex, CASE WHEN genderid = 4 THEN 'M' WHEN genderid = 5 THEN 'F' END AS sex_strict, CAST(2023 - year(birthdate) AS INTEGER) AS age
    FROM patient WHERE regnum IS NOT NULL
),
pa AS (
    SELECT *, CASE WHEN transferid IS NULL THEN 'OTHER' WHEN transferid = 47 THEN 'IDU' WHEN transferid = 48 AND sex = 'M' THEN 'MHETERO' WHEN transferid = 48 AND sex = 'F' THEN 'FHETERO' WHEN transferid = 49 THEN 'HOMO' WHEN transferid IN (50, 51, 52) THEN 'OTHER' END AS route, CASE WHEN age < 15 THEN '<15' WHEN age >= 15 THEN sex || '15+' END AS band_coarse FROM pa0
),
roster AS (
    SELECT DISTINCT CAST(TRY_CAST(trim(id) AS DOUBLE) AS BIGINT) AS id FROM art_roster
    WHERE TRY_CAST(trim(id) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(id) AS DOUBLE) = floor(TRY_CAST(trim(id) AS DOUBLE))
),
treated AS (
    SELECT DISTINCT p.regnum AS id FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND a.arvgetdate BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
      AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357))
),
byr AS (SELECT * FROM pa WHERE regdate <= DATE '2023-12-31'),
r AS (SELECT * FROM byr WHERE id IN (SELECT id FROM roster)),
t AS (SELECT * FROM byr WHERE id IN (SELECT id FROM treated))
SELECT 'roster' AS source, 'total' AS breakdown, 'all' AS level, count(DISTINCT id) AS n FROM r
UNION ALL SELECT 'roster' AS source, 'band', band_coarse, count(*) FROM r GROUP BY band_coarse
UNION ALL SELECT 'roster' AS source, 'route', route, count(*) FROM r GROUP BY route
UNION ALL
SELECT 'dispensing', 'total', 'all', count(DISTINCT id) FROM t
UNION ALL SELECT 'dispensing', 'band', band_coarse, count(*) FROM t GROUP BY band_coarse
UNION ALL SELECT 'dispensing', 'route', route, count(*) FROM t GROUP BY route
