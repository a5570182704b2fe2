-- Latest CD4 date and highest CD4 value in 2023.
WITH
la AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt, s.personellid AS prs,
           s.regdate AS crtdate, s.investigationid AS vid
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    WHERE s.investigationid IN (151, 157) AND s.result_num IS NOT NULL
)
SELECT id, max(labdate) AS cd4_date, max(rslt) AS cd4_max FROM la
WHERE vid = 157 AND id IS NOT NULL AND year(labdate) = 2023 GROUP BY id
