-- E-mail address without spaces, upper-cased.
SELECT clntnum, nullif(upper(replace(rinternet, ' ', '')), '') AS email_clean FROM client_profiles
