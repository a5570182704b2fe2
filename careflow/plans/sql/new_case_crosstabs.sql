-- 2023 registrations: region, route code and youth band against loose sex, zero-filled.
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
x AS (
    SELECT sex, CAST(regionid AS VARCHAR) AS region, CAST(transferid AS VARCHAR) AS transfer,
           CASE WHEN age < 15 THEN '<15' WHEN age < 25 THEN sex || '15-24' WHEN age >= 25 THEN sex || '15+' END AS youth
    FROM new
),
long AS (
    SELECT 'region' AS dim, region AS row_level, sex FROM x
    UNION ALL SELECT 'transfer', transfer, sex FROM x
    UNION ALL SELECT 'youth', youth, sex FROM x
),
rows_ AS (SELECT DISTINCT dim, row_level FROM long),
sexes AS (SELECT DISTINCT sex FROM x)
SELECT r.dim, r.row_level, s.sex,
       (SELECT count(*) FROM long l WHERE l.dim = r.dim AND l.row_level IS NOT DISTINCT FROM r.row_level
                                  AND l.sex IS NOT DISTINCT FROM s.sex) AS n
FROM rows_ r CROSS JOIN sexes s
