-- Visits of registered patients with a known status other than closed.
SELECT DISTINCT p.regnum AS id, v.visitdate AS vdate, v.patstatustid AS vstatus, v.personellid AS prs,
       v.createdate AS crtdate, v.visitcenterid AS vcntr
FROM patient p JOIN visit v ON v.patientid = p.patientid
WHERE p.regnum IS NOT NULL AND v.patstatustid IS NOT NULL AND v.patstatustid <> 251
