SELECT * FROM partners_in_june
