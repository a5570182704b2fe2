-- Every visit of a known patient, distinct on the output columns.
SELECT DISTINCT p.regnum AS id, v.visitid, v.visitdate AS vdate, v.patstatustid AS vstatus, v.visitcenterid AS vcntr,
       v.tocenterid AS tocntr, v.patient_weight AS pweight, v.patient_heigth AS pheight, v.doctorid AS vdoctor
FROM visit v JOIN patient p ON v.patientid = p.patientid
