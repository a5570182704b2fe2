-- Every dispensing of a known patient; repeats kept.
SELECT p.regnum AS id, a.arvgetdate AS arvgdate, a.createdate AS arvcrdate, a.personellid AS prscode,
       a.arvstatusid AS arvst, a.arvcombinationid AS arvcmbid
FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
