SELECT list_name, symbol,
    CASE WHEN list_contains(file_columns, 'Company Name') THEN company_name ELSE symbol END AS company,
    CASE WHEN list_contains(file_columns, 'Sector') THEN sector ELSE 'Other' END AS sector,
    CASE WHEN list_contains(file_columns, 'Industry') THEN industry
        WHEN list_contains(file_columns, 'Sector') THEN sector ELSE 'Other' END AS industry
FROM members
