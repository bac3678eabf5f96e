-- Display name: trimmed given name and surname joined by one space.
SELECT clntnum, nullif(concat_ws(' ', nullif(trim(lgivname, ' '), ''), nullif(trim(lsurname, ' '), '')), '') AS full_name
FROM client_profiles
