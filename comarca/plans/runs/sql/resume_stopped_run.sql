SELECT table_name AS output_name, row_count, 1::BIGINT AS attempt FROM export_model
UNION ALL SELECT 'level_coverage', count(*), 2 FROM level_coverage
UNION ALL SELECT 'large_centres', count(*), 2 FROM large_centres
UNION ALL SELECT 'department_summary', count(*), 2 FROM department_summary
UNION ALL SELECT 'top_email_providers', count(*), 2 FROM top_email_providers
