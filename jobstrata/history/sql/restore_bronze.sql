-- Archiving and restoring loses nothing.
SELECT * FROM bronze_postings
