-- The person extract with rows equal in every column kept once.
SELECT DISTINCT * FROM primary_person
