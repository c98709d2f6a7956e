SELECT * FROM titles_to_date
