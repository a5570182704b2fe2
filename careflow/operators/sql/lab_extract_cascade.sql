-- Results of all known tests with test name, distinct.
SELECT DISTINCT p.regnum AS id, p.pin AS pn, s.startdate AS labdate, s.result_num AS rslt, s.result AS rslttxt,
       s.investigationid AS vid, i.name AS vnm, s.centerid AS labcenter
FROM patient p JOIN visit v ON v.patientid = p.patientid
JOIN visitstandard s ON s.visitid = v.visitid
JOIN investigation i ON i.investigationid = s.investigationid
