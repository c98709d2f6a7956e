SELECT * FROM partner_days JOIN calendar USING (day_dt)
