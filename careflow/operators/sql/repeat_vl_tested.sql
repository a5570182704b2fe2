-- Patients with at least two distinct viral-load extract rows.
WITH
la AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt, s.personellid AS prs,
           s.regdate AS crtdate, s.investigationid AS vid
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    WHERE s.investigationid IN (151, 157) AND s.result_num IS NOT NULL
)
SELECT id, count(*) AS n_tests FROM la WHERE vid = 151 AND id IS NOT NULL GROUP BY id HAVING count(*) >= 2
