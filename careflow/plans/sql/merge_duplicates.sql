-- One record per person: each value from the first row of the group that has one.
WITH RECURSIVE
keys AS (
    SELECT patientid, 'r' || regnum AS k FROM patient WHERE regnum IS NOT NULL
    UNION ALL SELECT patientid, 'p' || trim(pin) FROM patient WHERE trim(pin) <> ''
),
links AS (SELECT DISTINCT a.patientid AS a, b.patientid AS b FROM keys a JOIN keys b ON a.k = b.k AND a.patientid <> b.patientid),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
moved AS (SELECT a AS patientid, least(a, min(b)) AS record FROM reach GROUP BY a),
own AS (SELECT p.*, coalesce(m.record, p.patientid) AS record FROM patient p LEFT JOIN moved m USING (patientid)),
visits AS (SELECT record, count(*) AS n FROM visit JOIN own USING (patientid) GROUP BY record),
given AS (SELECT record, count(*) AS n FROM arvpatient JOIN own USING (patientid) GROUP BY record),
merged AS (
    SELECT record,
           first(regnum ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE regnum IS NOT NULL) AS regnum,
           first(pin ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE pin IS NOT NULL) AS pin,
           first(genderid ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE genderid IS NOT NULL) AS genderid,
           first(birthdate ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE birthdate IS NOT NULL) AS birthdate,
           min(regdate) AS regdate,
           first(deathdate ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE deathdate IS NOT NULL) AS deathdate,
           first(deathfixdate ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE deathfixdate IS NOT NULL) AS deathfixdate,
           first(arvdate ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE arvdate IS NOT NULL) AS arvdate,
           first(transferid ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE transferid IS NOT NULL) AS transferid,
           first(doctorid ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE doctorid IS NOT NULL) AS doctorid,
           first(regionid ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE regionid IS NOT NULL) AS regionid,
           first(citizenshipid ORDER BY regdate NULLS LAST, patientid) FILTER (WHERE citizenshipid IS NOT NULL) AS citizenshipid,
           count(*) AS n_merged
    FROM own GROUP BY record
)
SELECT m.record AS patientid, m.* EXCLUDE (record), coalesce(v.n, 0) AS n_visits, coalesce(g.n, 0) AS n_dispensings
FROM merged m LEFT JOIN visits v USING (record) LEFT JOIN given g USING (record)
