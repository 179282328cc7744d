SELECT * FROM company_identifiers
