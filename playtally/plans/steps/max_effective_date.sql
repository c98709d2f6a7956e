SELECT *, (SELECT max(s.effective_date) FROM snapshots s WHERE s.effective_date <= day_dt) AS effective_date
FROM viewing_days
