-- The master with a number on each row.
SELECT *, row_number() OVER () AS row_no FROM user_master
