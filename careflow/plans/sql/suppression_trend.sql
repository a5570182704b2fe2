-- Patients tested and suppressed per calendar year, from each registered patient's last viral load of the year.
WITH
vx AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    JOIN investigation i ON i.investigationid = s.investigationid
    WHERE s.investigationid = 151 AND p.regnum IS NOT NULL AND s.startdate IS NOT NULL
),
vl AS (
    SELECT id, vl_year, rslt FROM (
        SELECT id, year(labdate) AS vl_year, rslt,
               row_number() OVER (PARTITION BY id, year(labdate) ORDER BY labdate DESC, rslt DESC NULLS FIRST) AS rn
        FROM vx
    ) WHERE rn = 1
),
g AS (
    SELECT vl_year, count(*) AS tested, count(rslt) AS with_result,
           count(*) FILTER (WHERE rslt < 1000) AS und1000,
           count(*) FILTER (WHERE rslt < 200) AS und200
    FROM vl GROUP BY vl_year
)
SELECT vl_year, tested, with_result, und1000, und200,
       round_even(und1000 * 100.0 / tested, 1) AS pct_und1000,
       round_even(und200 * 100.0 / tested, 1) AS pct_und200
FROM g
