-- Quartiles of the first-ever CD4 of the 2023 cascade cohort per registration year.
WITH
cv AS (
    SELECT p.regnum AS id, v.visitdate AS vdate, v.patstatustid AS vstatus
    FROM visit v JOIN patient p ON v.patientid = p.patientid
    WHERE p.regnum IS NOT NULL
),
lv AS (
    SELECT id, last_vdate, last_status FROM (
        SELECT id, vstatus AS last_status,
               row_number() OVER (PARTITION BY id ORDER BY vdate DESC NULLS FIRST, vstatus DESC NULLS FIRST) AS rn,
               CASE WHEN count(*) OVER (PARTITION BY id) = count(vdate) OVER (PARTITION BY id)
                    THEN max(vdate) OVER (PARTITION BY id) END AS last_vdate
        FROM cv) WHERE rn = 1
),
excl AS (SELECT DISTINCT id FROM anonymous_ids WHERE id IS NOT NULL),
cp AS (
    SELECT patientid, regnum AS id, regdate, deathdate, arvdate, doctorid, transferid, genderid, birthdate,
           CASE WHEN genderid = 4 THEN 'M' WHEN genderid IS NOT NULL THEN 'F' END AS sex, CAST(floor(date_diff('day', birthdate, DATE '2023-12-31') / 365.25) AS INTEGER) AS age
    FROM patient WHERE regnum IS NOT NULL
),
cohort AS (
    SELECT cp.*, CASE WHEN transferid IS NULL THEN 'OTHER' WHEN transferid = 47 THEN 'IDU' WHEN transferid = 48 AND sex = 'M' THEN 'MHETERO' WHEN transferid = 48 AND sex = 'F' THEN 'FHETERO' WHEN transferid = 49 THEN 'MSM' WHEN transferid IN (50, 51, 52) THEN 'OTHER' END AS route, CASE WHEN age < 15 THEN '<15' WHEN age >= 15 THEN sex || '15+' END AS band_coarse, CASE WHEN age > -1 AND age <= 14 THEN '0-14' WHEN age > 14 AND age <= 24 THEN '15-24' WHEN age > 24 AND age <= 1000 THEN '25+' END AS age_band3,
           lv.last_vdate, lv.last_status
    FROM cp LEFT JOIN lv ON lv.id = cp.id
    WHERE cp.regdate <= DATE '2023-12-31'
      AND (cp.deathdate IS NULL OR year(cp.deathdate) > 2023)
      AND cp.id NOT IN (SELECT id FROM excl)
      AND (lv.last_status IS NULL OR lv.last_status <> 255)
),
la AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt, s.personellid AS prs,
           s.regdate AS crtdate, s.investigationid AS vid
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    WHERE s.investigationid IN (151, 157) AND s.result_num IS NOT NULL
),
cd4 AS (
    SELECT id, rslt AS cd4 FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY labdate ASC NULLS LAST, rslt ASC) AS rn
        FROM la WHERE vid = 157 AND id IS NOT NULL) WHERE rn = 1
),
ld AS (
    SELECT CAST(year(c.regdate) AS INTEGER) AS reg_year, cd4.cd4
    FROM cohort c JOIN cd4 ON cd4.id = c.id
)
SELECT reg_year, count(*) AS n,
       quantile_cont(cd4, 0.25) AS cd4_q1, quantile_cont(cd4, 0.5) AS cd4_median, quantile_cont(cd4, 0.75) AS cd4_q3
FROM ld GROUP BY reg_year
