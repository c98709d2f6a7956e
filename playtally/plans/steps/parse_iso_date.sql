SELECT report_row_id, report_dt, day_dt FROM dated_report
