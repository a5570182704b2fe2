-- Share of 2023 registrations with any annual-profile visit.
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
vis AS (
    SELECT DISTINCT p.regnum AS id FROM visit v JOIN patient p ON v.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND v.patstatustid IS NOT NULL AND v.patstatustid <> 251
),
c AS (SELECT count(*) AS n_new, count(*) FILTER (WHERE id IN (SELECT id FROM vis)) AS n_linked FROM new)
SELECT n_new, n_linked, CASE WHEN n_new > 0 THEN round_even(n_linked * 100.0 / n_new, 0) END AS pct FROM c
