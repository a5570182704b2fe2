-- Any December 2023 dispensing with a known regimen without one of nine stop codes.
SELECT DISTINCT p.regnum AS id FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
JOIN codebook c ON c.codeid = a.arvcombinationid
WHERE p.regnum IS NOT NULL AND a.arvgetdate BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
  AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357, 364, 539, 598, 626, 627))
