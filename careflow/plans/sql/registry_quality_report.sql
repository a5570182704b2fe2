-- Failed rows per check of the source tables.
WITH a AS (
    SELECT a.*, p.patientid AS known, p.deathdate, c.codeid FROM arvpatient a
    LEFT JOIN patient p ON p.patientid = a.patientid LEFT JOIN codebook c ON c.codeid = a.arvcombinationid
)
SELECT 'patient.shared_regnum' AS check_name, count(*) AS n_checked,
       count(*) FILTER (WHERE regnum IN (SELECT regnum FROM patient WHERE regnum IS NOT NULL GROUP BY regnum HAVING count(*) > 1)) AS n_failed FROM patient
UNION ALL SELECT 'patient.born_late', count(*), count(*) FILTER (WHERE birthdate > regdate) FROM patient
UNION ALL SELECT 'patient.died_early', count(*), count(*) FILTER (WHERE deathdate < regdate) FROM patient
UNION ALL SELECT 'visit.no_patient', count(*), count(*) FILTER (WHERE p.patientid IS NULL) FROM visit v LEFT JOIN patient p ON p.patientid = v.patientid
UNION ALL SELECT 'visit.undated', count(*), count(*) FILTER (WHERE visitdate IS NULL) FROM visit
UNION ALL SELECT 'visit.future', count(*), count(*) FILTER (WHERE visitdate > DATE '2024-11-30') FROM visit
UNION ALL SELECT 'visitstandard.no_visit', count(*), count(*) FILTER (WHERE v.visitid IS NULL) FROM visitstandard s LEFT JOIN visit v ON v.visitid = s.visitid
UNION ALL SELECT 'arvpatient.no_patient', count(*), count(*) FILTER (WHERE known IS NULL) FROM a
UNION ALL SELECT 'arvpatient.no_regimen', count(*), count(*) FILTER (WHERE codeid IS NULL) FROM a
UNION ALL SELECT 'arvpatient.after_death', count(*), count(*) FILTER (WHERE arvgetdate > deathdate) FROM a
UNION ALL SELECT 'arvpatient.repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arvpatient)) FROM arvpatient
