SELECT * FROM holdings_panel
