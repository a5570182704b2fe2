-- Viral-load and CD4 results of early-registered patients before 2021-02-17.
SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result_num AS rslt, s.investigationid AS vid
FROM patient p JOIN visit v ON v.patientid = p.patientid
JOIN visitstandard s ON s.visitid = v.visitid
JOIN investigation i ON i.investigationid = s.investigationid
WHERE p.regnum IS NOT NULL AND p.regdate < DATE '2023-04-01' AND p.regdate < DATE '2021-01-01'
  AND s.investigationid IN (151, 157) AND s.result_num IS NOT NULL AND s.startdate < DATE '2021-02-17'
