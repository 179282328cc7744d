SELECT * FROM annual_firm_ownership
