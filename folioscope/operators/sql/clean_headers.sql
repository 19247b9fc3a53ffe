-- Short measure name of every raw header of the variable-width reports.
WITH r AS (SELECT DISTINCT report, unnest(headers) AS raw_header FROM report_cells
           WHERE report IN ('facs', 'factors_return_decomp_by_factor', 'factors_risk', 'time_series_return_attr'))
SELECT report, raw_header,
  CASE report
    WHEN 'facs' THEN replace(replace(raw_header, 'FaCS ', ''), ' - Active', '')
    WHEN 'factors_return_decomp_by_factor' THEN replace(replace(replace(replace(replace(raw_header, ' Net Contribution ', ''), 'Return', ''), '% ', ''), '(', ''), ')', '')
    WHEN 'factors_risk' THEN replace(replace(replace(raw_header, 'Net Period Forecast ', ''), ' Active Risk Contribution', ''), ' Risk', '')
    ELSE replace(replace(replace(replace(raw_header, 'Net', ''), 'Period', ''), '[', ''), '] ', '')
  END AS header
FROM r
