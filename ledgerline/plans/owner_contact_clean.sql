-- Mobile number cut to its last ten digits; tax identity number to upper-case letters and digits.
SELECT clntnum,
  nullif(right(regexp_replace(rmblphone, '[^0-9]', '', 'g'), 10), '') AS rmblphone_clean,
  nullif(upper(regexp_replace(zpanno, '[^0-9A-Za-z]', '', 'g')), '') AS zpanno_clean
FROM client_profiles
