-- Landline numbers cut to their last ten digits.
SELECT clntnum,
  nullif(right(regexp_replace(cltphone01, '[^0-9]', '', 'g'), 10), '') AS phone01_clean,
  nullif(right(regexp_replace(cltphone02, '[^0-9]', '', 'g'), 10), '') AS phone02_clean
FROM client_profiles
