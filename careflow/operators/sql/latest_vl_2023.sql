-- Last viral load of 2023 from the cascade extract, with classes.
WITH x AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    JOIN investigation i ON i.investigationid = s.investigationid
    WHERE s.investigationid = 151 AND p.regnum IS NOT NULL AND year(s.startdate) = 2023
), last AS (
    SELECT id, labdate AS vl_date, rslt AS vl_result FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY labdate DESC, rslt DESC NULLS FIRST) AS rn FROM x
    ) WHERE rn = 1
)
SELECT id, vl_date, vl_result,
       CASE WHEN vl_result IS NOT NULL THEN 'vldn' ELSE 'not' END AS vl_present,
       CASE WHEN vl_result < 1000 THEN 'Und1000' WHEN vl_result >= 1000 THEN 'NonUndVL' END AS und1000,
       CASE WHEN vl_result < 200 THEN 'Und200' WHEN vl_result >= 200 THEN 'NonUndVL' END AS und200
FROM last
