-- Zero-filled sex by three-way band table of the annual cohort.
WITH
pa0 AS (
    SELECT patientid, regnum AS id, regdate, deathdate, arvdate, transferid, regionid, genderid, birthdate,
           CASE WHEN genderid = 4 THEN 'M' WHEN genderid IS NOT NULL THEN 'F' END AS sex, CASE WHEN genderid = 4 THEN 'M' WHEN genderid = 5 THEN 'F' END AS sex_strict, CAST(2023 - year(birthdate) AS INTEGER) AS age
    FROM patient WHERE regnum IS NOT NULL
),
pa AS (
    SELECT *, CASE WHEN transferid IS NULL THEN 'OTHER' WHEN transferid = 47 THEN 'IDU' WHEN transferid = 48 AND sex = 'M' THEN 'MHETERO' WHEN transferid = 48 AND sex = 'F' THEN 'FHETERO' WHEN transferid = 49 THEN 'HOMO' WHEN transferid IN (50, 51, 52) THEN 'OTHER' END AS route, CASE WHEN age < 15 THEN '<15' WHEN age >= 15 THEN sex || '15+' END AS band_coarse FROM pa0
),
av AS (
    SELECT p.regnum AS id, v.visitdate AS vdate, v.patstatustid AS vstatus
    FROM visit v JOIN patient p ON v.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND v.patstatustid IS NOT NULL AND v.patstatustid <> 251
),
lv AS (
    SELECT id, last_vdate, last_status FROM (
        SELECT id, vstatus AS last_status,
               row_number() OVER (PARTITION BY id ORDER BY vdate DESC NULLS FIRST, vstatus DESC NULLS FIRST) AS rn,
               CASE WHEN count(*) OVER (PARTITION BY id) = count(vdate) OVER (PARTITION BY id)
                    THEN max(vdate) OVER (PARTITION BY id) END AS last_vdate
        FROM av) WHERE rn = 1
),
excl AS (SELECT DISTINCT id FROM anonymous_ids WHERE id IS NOT NULL),
cohort AS (
    SELECT pa.* FROM pa LEFT JOIN lv ON lv.id = pa.id
    WHERE pa.regdate <= DATE '2023-12-31'
      AND (pa.deathdate IS NULL OR year(pa.deathdate) > 2023)
      AND pa.id NOT IN (SELECT id FROM excl)
      AND (lv.last_status IS NULL OR lv.last_status <> 255)
),
cohort3 AS (SELECT *, CASE WHEN age > -1 AND age <= 14 THEN '0-14' WHEN age > 14 AND age <= 24 THEN '15-24' WHEN age > 24 AND age <= 1000 THEN '25+' END AS age_band3 FROM cohort),
sexes AS (SELECT DISTINCT sex FROM cohort3 WHERE sex IS NOT NULL),
bands AS (SELECT * FROM (VALUES ('0-14'), ('15-24'), ('25+')) t(age_band3))
SELECT s.sex, b.age_band3, count(c.patientid) AS n
FROM sexes s CROSS JOIN bands b LEFT JOIN cohort3 c ON c.sex = s.sex AND c.age_band3 = b.age_band3
GROUP BY ALL
