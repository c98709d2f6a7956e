SELECT sheet_nm, filter_name, sheet_row, filter_value, count(*) OVER same_name - 1 AS shadowed
FROM rule_sheet
WINDOW same_name AS (PARTITION BY sheet_nm, filter_name)
QUALIFY sheet_row = min(sheet_row) OVER same_name
