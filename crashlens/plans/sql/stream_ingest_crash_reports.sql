-- Each distinct crash report once.
SELECT DISTINCT * FROM crashes
