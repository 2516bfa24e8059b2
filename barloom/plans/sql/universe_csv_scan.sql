SELECT list_name, symbol,
    CASE WHEN list_contains(file_columns, 'Company Name') THEN company_name END AS company_name,
    CASE WHEN list_contains(file_columns, 'Industry') THEN industry END AS industry,
    CASE WHEN list_contains(file_columns, 'Sector') THEN sector END AS sector
FROM constituents WHERE symbol IS NOT NULL
