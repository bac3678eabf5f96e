-- Each policies row with its owner's details; birth date as DD/MM/YYYY.
SELECT p.chdrnum, p.cownnum AS client_no, c.marryd, c.cltsex,
  strftime(CASE WHEN regexp_matches(c.cltdob, '^[0-9]{8}$') AND c.cltdob NOT IN ('0', '99999999')
           THEN CAST(try_strptime(c.cltdob, '%Y%m%d') AS DATE) END, '%d/%m/%Y') AS cltdob,
  c.occpcode AS occupation_code
FROM policies p LEFT JOIN client_profiles c ON c.clntnum = p.cownnum
