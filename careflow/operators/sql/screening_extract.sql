-- Distinct screenings of type 149 per patient and date.
SELECT DISTINCT p.regnum, s.screeningdate AS scrd, s.result, s.vaccinationid
FROM patient p JOIN visit v ON v.patientid = p.patientid
JOIN visitscreening s ON s.visitid = v.visitid JOIN codebook c ON c.codeid = s.vaccinationid
WHERE s.vaccinationid = 149
