-- Repeat-tested roster patients by coarse band.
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
rp AS (SELECT * FROM pa WHERE regdate <= DATE '2023-12-31' AND id IN (SELECT id FROM roster)),
la AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt, s.personellid AS prs,
           s.regdate AS crtdate, s.investigationid AS vid
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    WHERE s.investigationid IN (151, 157) AND s.result_num IS NOT NULL
),
rep AS (SELECT id FROM la WHERE vid = 151 AND id IS NOT NULL GROUP BY id HAVING count(*) >= 2)
SELECT band_coarse AS band, count(*) AS n FROM rp WHERE id IN (SELECT id FROM rep) GROUP BY 1
