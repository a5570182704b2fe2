-- Patient-level legacy cascade at 2023-04-01.
WITH
lv AS (
    SELECT DISTINCT p.regnum AS id, v.visitdate AS vdate, v.patstatustid AS vstatus
    FROM patient p JOIN visit v ON v.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND p.regdate < DATE '2023-04-01' AND p.regdate < DATE '2021-01-01'
      AND v.visitdate < DATE '2021-02-17'
),
last AS (
    SELECT id, vdate, vstatus FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY vdate DESC, vstatus DESC NULLS FIRST) AS rn
        FROM lv WHERE vdate < DATE '2023-04-01') WHERE rn = 1
),
sx AS (
    SELECT id, sex, birthdate FROM (
        SELECT regnum AS id, CASE WHEN genderid = 4 THEN 'M' WHEN genderid IS NOT NULL THEN 'F' END AS sex, birthdate, row_number() OVER (PARTITION BY regnum ORDER BY patientid) AS rn
        FROM patient WHERE regnum IS NOT NULL AND regdate < DATE '2023-04-01') WHERE rn = 1
),
em AS (
    SELECT last.id, CAST(year(last.vdate) AS INTEGER) AS last_year, sx.sex, sx.birthdate
    FROM last LEFT JOIN sx ON sx.id = last.id WHERE last.vstatus = 255
),
lp AS (
    SELECT patientid, regnum AS id, CASE WHEN genderid = 4 THEN 'M' WHEN genderid IS NOT NULL THEN 'F' END AS sex,
           CASE WHEN transferid = 47 THEN 'IDU' WHEN transferid = 48 AND genderid = 4 THEN 'HETM'
                WHEN transferid = 48 AND genderid = 5 THEN 'HETF' WHEN transferid = 49 THEN 'HOMO' ELSE 'Other' END AS route,
           CAST(floor(date_diff('day', birthdate, DATE '2023-04-01') / 365.25) AS INTEGER) AS age
    FROM patient
    WHERE regnum IS NOT NULL AND regdate < DATE '2023-04-01'
      AND regnum NOT IN (SELECT id FROM em)
      AND regnum NOT IN (SELECT id FROM anonymous_ids WHERE id IS NOT NULL)
      AND (deathfixdate IS NULL OR deathfixdate > DATE '2023-04-01')
),
seen AS (SELECT DISTINCT id FROM lv WHERE vdate < DATE '2023-04-01'),
lx AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    JOIN investigation i ON i.investigationid = s.investigationid
    WHERE p.regnum IS NOT NULL AND p.regdate < DATE '2023-04-01' AND p.regdate < DATE '2021-01-01'
      AND s.investigationid = 151 AND s.result_num IS NOT NULL AND s.startdate < DATE '2021-02-17'
      AND s.startdate BETWEEN DATE '2020-01-01' AND DATE '2023-04-01'
),
vl AS (
    SELECT id, rslt AS vl_result FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY labdate DESC, rslt DESC) AS rn FROM lx) WHERE rn = 1
),
roster AS (
    SELECT DISTINCT CAST(TRY_CAST(trim(id) AS DOUBLE) AS BIGINT) AS id FROM art_roster
    WHERE TRY_CAST(trim(id) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(id) AS DOUBLE) = floor(TRY_CAST(trim(id) AS DOUBLE))
),
lt AS (
    SELECT lp.patientid, lp.id, lp.sex, lp.route, lp.age, (CASE WHEN lp.age > 0 AND lp.age <= 14 THEN '<15' WHEN lp.age > 14 AND lp.age <= 24 THEN '15-24' WHEN lp.age > 24 AND lp.age <= 100 THEN '25+' END) AS age_band3,
           CASE WHEN seen.id IS NOT NULL THEN 'vy' END AS seen, vl.vl_result,
           CASE WHEN vl.vl_result < 1000 THEN 1 WHEN vl.vl_result >= 1000 THEN 0 END AS und1000,
           CASE WHEN vl.vl_result < 200 THEN 1 WHEN vl.vl_result >= 200 THEN 0 END AS und200,
           CASE WHEN roster.id IS NOT NULL THEN 'y' END AS arv2020
    FROM lp LEFT JOIN seen ON seen.id = lp.id LEFT JOIN vl ON vl.id = lp.id LEFT JOIN roster ON roster.id = lp.id
)
SELECT *, CASE WHEN vl_result IS NOT NULL AND arv2020 = 'y' THEN 'artvly' ELSE 'ndt' END AS art_vl FROM lt
