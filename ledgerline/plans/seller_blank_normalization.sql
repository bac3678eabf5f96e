-- Seller rows with the empty string read as NULL.
SELECT pos_application_rk, nullif(fls_cd, '') AS fls_cd, nullif(fls_agency_cd, '') AS fls_agency_cd,
       nullif(lg_cd, '') AS lg_cd
FROM distributor_details
