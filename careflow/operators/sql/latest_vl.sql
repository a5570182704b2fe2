-- Latest viral load over all dates.
WITH
la AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt, s.personellid AS prs,
           s.regdate AS crtdate, s.investigationid AS vid
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    WHERE s.investigationid IN (151, 157) AND s.result_num IS NOT NULL
),
lvl AS (
    SELECT id, vl_date, vl_result FROM (
        SELECT id, labdate AS vl_date, rslt AS vl_result,
               row_number() OVER (PARTITION BY id ORDER BY labdate DESC NULLS FIRST, rslt DESC) AS rn
        FROM la WHERE vid = 151 AND id IS NOT NULL) WHERE rn = 1
)
SELECT * FROM lvl
