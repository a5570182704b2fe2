-- Patients with a 2023 restart status by coarse band.
WITH
pa0 AS (
    SELECT patientid, regnum AS id, regdate, deathdate, arvdate, transferid, regionid, genderid, birthdate,
           CASE WHEN genderid = 4 THEN 'M' WHEN genderid IS NOT NULL THEN 'F' END AS sex, CASE WHEN genderid = 4 THEN 'M' WHEN genderid = 5 THEN 'F' END AS sex_strict, CAST(2023 - year(birthdate) AS INTEGER) AS age
    FROM patient WHERE regnum IS NOT NULL
),
pa AS (
    SELECT *, CASE WHEN transferid IS NULL THEN 'OTHER' WHEN transferid = 47 THEN 'IDU' WHEN transferid = 48 AND sex = 'M' THEN 'MHETERO' WHEN transferid = 48 AND sex = 'F' THEN 'FHETERO' WHEN transferid = 49 THEN 'HOMO' WHEN transferid IN (50, 51, 52) THEN 'OTHER' END AS route, CASE WHEN age < 15 THEN '<15' WHEN age >= 15 THEN sex || '15+' END AS band_coarse FROM pa0
),
sr AS (
    SELECT p.regnum AS id, min(a.arvstatusid) AS arvfst, max(a.arvstatusid) AS rearvt
    FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND year(a.arvgetdate) = 2023 AND a.arvstatusid IN (266, 267)
    GROUP BY p.regnum
)
SELECT pa.band_coarse AS band, count(*) AS n FROM sr JOIN pa ON pa.id = sr.id WHERE sr.rearvt = 267 GROUP BY 1
