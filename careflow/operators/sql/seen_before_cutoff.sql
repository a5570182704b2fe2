-- Patients with a legacy visit before 2023-04-01.
WITH
lv AS (
    SELECT DISTINCT p.regnum AS id, v.visitdate AS vdate, v.patstatustid AS vstatus
    FROM patient p JOIN visit v ON v.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND p.regdate < DATE '2023-04-01' AND p.regdate < DATE '2021-01-01'
      AND v.visitdate < DATE '2021-02-17'
)
SELECT DISTINCT id, 'vy' AS vst FROM lv WHERE vdate < DATE '2023-04-01'
