SELECT * FROM partner_days
