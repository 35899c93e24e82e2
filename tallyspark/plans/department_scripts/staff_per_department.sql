-- Rows per department; null is its own group.
SELECT dept, COUNT(*) AS staff_count FROM staff_directory GROUP BY dept
