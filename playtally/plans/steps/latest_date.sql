SELECT max(day_dt) AS latest_dt, count(*) - count(day_dt) AS undated_rows FROM dated_report
