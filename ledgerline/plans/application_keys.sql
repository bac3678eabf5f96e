-- Every proposal key in the proposal or seller table, once.
SELECT pos_application_rk FROM distributor_details
UNION
SELECT pos_application_rk FROM applications
