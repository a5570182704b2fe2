-- Earliest CD4, lowest value on a tie, undated last.
WITH
la AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt, s.personellid AS prs,
           s.regdate AS crtdate, s.investigationid AS vid
    FROM patient p JOIN visit v ON v.patientid = p.patientid JOIN visitstandard s ON s.visitid = v.visitid
    WHERE s.investigationid IN (151, 157) AND s.result_num IS NOT NULL
)
SELECT id, labdate AS cd4_date, rslt AS cd4 FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY labdate ASC NULLS LAST, rslt ASC) AS rn
    FROM la WHERE vid = 157 AND id IS NOT NULL) WHERE rn = 1
