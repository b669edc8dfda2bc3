SELECT *, file_name IN (FROM accepted_files) AS accepted
FROM file_verdicts
