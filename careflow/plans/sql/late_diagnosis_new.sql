-- 2023 registrations with a first CD4 in 2023 by strict coarse band and CD4 class.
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
la AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt, s.personellid AS prs,
           s.regdate AS crtdate, s.investigationid AS vid
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    WHERE s.investigationid IN (151, 157) AND s.result_num IS NOT NULL
),
cd4 AS (
    SELECT id, rslt AS cd4 FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY labdate ASC, rslt ASC) AS rn
        FROM la WHERE vid = 157 AND id IS NOT NULL AND year(labdate) = 2023) WHERE rn = 1
),
x AS (
    SELECT CASE WHEN age < 15 THEN '<15' WHEN age > 15 THEN sex_strict || '15+' END AS band,
           CASE WHEN cd4 < 200 THEN '<200' ELSE '200+' END AS cd4_200,
           CASE WHEN cd4 < 350 THEN '<350' ELSE '350+' END AS cd4_350
    FROM new JOIN cd4 ON cd4.id = new.id
)
SELECT band, cd4_200, cd4_350, count(*) AS n FROM x GROUP BY ALL
