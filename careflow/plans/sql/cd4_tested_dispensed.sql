-- 2023 CD4 facts of December-treated patients.
WITH
la AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt, s.personellid AS prs,
           s.regdate AS crtdate, s.investigationid AS vid
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    WHERE s.investigationid IN (151, 157) AND s.result_num IS NOT NULL
),
treated AS (
    SELECT DISTINCT p.regnum AS id FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND a.arvgetdate BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
      AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357))
)
SELECT id, max(labdate) AS cd4_date, max(rslt) AS cd4_max FROM la
WHERE vid = 157 AND id IS NOT NULL AND year(labdate) = 2023 AND id IN (SELECT id FROM treated) GROUP BY id
