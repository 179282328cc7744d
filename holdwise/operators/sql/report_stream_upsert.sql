SELECT source, holder_id, security_id, report_date, quarter, adj_holding, load_ts FROM report_ingest
