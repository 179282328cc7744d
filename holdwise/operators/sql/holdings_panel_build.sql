SELECT * FROM adjusted_security_holdings
