SELECT o.* FROM firm_ownership_ex_reit o WHERE o.sec_country IN (SELECT iso FROM country_tiers)
