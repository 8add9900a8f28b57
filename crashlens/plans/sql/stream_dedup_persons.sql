-- Each distinct person row once.
SELECT DISTINCT * FROM primary_person
