-- Patients linked by registration number or personal code, through any number of others.
WITH RECURSIVE
keys AS (
    SELECT patientid, 'r' || regnum AS k FROM patient WHERE regnum IS NOT NULL
    UNION ALL SELECT patientid, 'p' || trim(pin) FROM patient WHERE trim(pin) <> ''
),
links AS (SELECT DISTINCT a.patientid AS a, b.patientid AS b FROM keys a JOIN keys b ON a.k = b.k AND a.patientid <> b.patientid),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS patientid, least(a, min(b)) AS group_id, count(DISTINCT b) AS group_size FROM reach GROUP BY a
