-- December-treated patients by coarse band and supply class.
WITH
pa0 AS (
    SELECT patientid, regnum AS id, regdate, deathdate, arvdate, transferid, regionid, genderid, birthdate,
           CASE WHEN genderid = 4 THEN 'M' WHEN genderid IS NOT NULL THEN 'F' END AS sex, CASE WHEN genderid = 4 THEN 'M' WHEN genderid = 5 THEN 'F' END AS sex_strict, CAST(2023 - year(birthdate) AS INTEGER) AS age
    FROM patient WHERE regnum IS NOT NULL
),
pa AS (
    SELECT *, CASE WHEN transferid IS NULL THEN 'OTHER' WHEN transferid = 47 THEN 'IDU' WHEN transferid = 48 AND sex = 'M' THEN 'MHETERO' WHEN transferid = 48 AND sex = 'F' THEN 'FHETERO' WHEN transferid = 49 THEN 'HOMO' WHEN transferid IN (50, 51, 52) THEN 'OTHER' END AS route, CASE WHEN age < 15 THEN '<15' WHEN age >= 15 THEN sex || '15+' END AS band_coarse FROM pa0
),
s AS (
    SELECT id, CASE WHEN arvst IN (530, 531, 607) THEN '3 month' WHEN arvst IN (599, 600) THEN '6 month' ELSE 'under 3' END AS supply
    FROM (
        SELECT p.regnum AS id, a.arvstatusid AS arvst,
               row_number() OVER (PARTITION BY p.regnum ORDER BY a.arvgetdate DESC, a.arvstatusid DESC NULLS FIRST) AS rn
        FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
        WHERE p.regnum IS NOT NULL AND a.arvgetdate BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
          AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357))
    ) WHERE rn = 1
)
SELECT pa.band_coarse AS band, s.supply, count(*) AS n FROM s JOIN pa ON pa.id = s.id GROUP BY ALL
