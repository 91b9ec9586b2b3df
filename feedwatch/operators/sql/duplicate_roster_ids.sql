-- Roster ids listed more than once.
SELECT distributor_id, count(*) AS roster_rows, count(DISTINCT contact_email) AS distinct_contacts,
       count(DISTINCT struct_pack(distributor_id := distributor_id, owner := owner, distributor_name := distributor_name, roster_tax_id := roster_tax_id, base_code := base_code, key_ref := key_ref, complete := complete, contact_email := contact_email, internal_email := internal_email, extra_email := extra_email)) = 1 AS identical
FROM distributor_roster WHERE distributor_id IS NOT NULL GROUP BY distributor_id HAVING count(*) >= 2
