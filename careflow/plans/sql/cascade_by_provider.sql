-- Care cascade of 2023 per provider name: stage counts and shares.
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
vx AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    JOIN investigation i ON i.investigationid = s.investigationid
    WHERE s.investigationid = 151 AND p.regnum IS NOT NULL AND year(s.startdate) = 2023
),
vl AS (
    SELECT id, labdate AS vl_date, rslt AS vl_result FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY labdate DESC, rslt DESC NULLS FIRST) AS rn FROM vx
    ) WHERE rn = 1
),
art AS (
    SELECT DISTINCT p.regnum AS id FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
    JOIN codebook cb ON cb.codeid = a.arvcombinationid
    WHERE p.regnum IS NOT NULL AND a.arvgetdate BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
      AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357, 364, 539, 598, 626, 627))
),
ct AS (
    SELECT c.patientid, c.doctorid, c.id, c.sex, c.route, c.age, c.age_band3, c.last_vdate, c.last_status, vl.vl_date, vl.vl_result,
           CASE WHEN vl.vl_result < 1000 THEN 'Und1000' WHEN vl.vl_result >= 1000 THEN 'NonUndVL' END AS und1000,
           CASE WHEN vl.vl_result < 200 THEN 'Und200' WHEN vl.vl_result >= 200 THEN 'NonUndVL' END AS und200,
           CASE WHEN c.last_vdate IS NOT NULL THEN 'Incare' ELSE 'NotIncare' END AS in_care,
           CASE WHEN art.id IS NOT NULL THEN 'ART' ELSE 'NotART' END AS on_art,
           CASE WHEN vl.id IS NOT NULL THEN 'VLDone' ELSE 'NonVL' END AS vl_done
    FROM cohort c LEFT JOIN vl ON vl.id = c.id LEFT JOIN art ON art.id = c.id
),
named AS (
    SELECT ct.*, coalesce(s.fname, 'NA') || ' ' || coalesce(s.lname, 'NA') AS doctorname
    FROM ct LEFT JOIN personell s ON s.personellid = ct.doctorid
),
g AS (
    SELECT doctorname, count(*) AS living,
           count(*) FILTER (WHERE in_care = 'Incare') AS in_care,
           count(*) FILTER (WHERE on_art = 'ART') AS on_art,
           count(*) FILTER (WHERE vl_done = 'VLDone') AS vl_done,
           count(*) FILTER (WHERE und1000 = 'Und1000') AS und1000,
           count(*) FILTER (WHERE und200 = 'Und200') AS und200
    FROM named GROUP BY doctorname
)
SELECT doctorname, living, in_care, on_art, vl_done, und1000, und200,
       round_even(in_care * 100.0 / living, 1) AS pct_in_care,
       round_even(on_art * 100.0 / living, 1) AS pct_on_art,
       round_even(vl_done * 100.0 / living, 1) AS pct_vl_done,
       CASE WHEN vl_done > 0 THEN round_even(und1000 * 100.0 / vl_done, 1) END AS pct_suppressed
FROM g
