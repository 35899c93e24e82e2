-- Rows of one department, compared exactly.
SELECT id, name, dept FROM staff_directory WHERE dept = :dept
