-- Every row of the staff table.
SELECT id, name, dept FROM staff_directory
