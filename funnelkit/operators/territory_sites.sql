-- Distinct (branch, wok, sto) of the EAST dimension region.
SELECT DISTINCT branch, wok, sto FROM territory_ref WHERE regional = 'EAST'
