-- Last legacy visit before the cut-off records leaving the country.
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
)
SELECT id, last_year, sex FROM em
