SELECT * FROM kpi
