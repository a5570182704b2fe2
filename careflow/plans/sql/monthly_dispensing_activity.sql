-- Dispensings and distinct patients per month.
SELECT CAST(date_trunc('month', a.arvgetdate) AS DATE) AS month, count(*) AS n_rows, count(DISTINCT p.regnum) AS n_patients
FROM arvpatient a JOIN patient p ON a.patientid = p.patientid WHERE a.arvgetdate IS NOT NULL GROUP BY 1
