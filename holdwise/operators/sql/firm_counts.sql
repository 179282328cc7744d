SELECT institution_id, quarter, inst_origin, count(*) AS n,
       count(*) FILTER (WHERE is_dom = 1) AS n_dom, count(*) FILTER (WHERE is_dom = 0) AS n_for,
       count(*) FILTER (WHERE is_dm = 1) AS n_dm, count(*) FILTER (WHERE is_em = 1) AS n_em,
       count(*) FILTER (WHERE is_fm = 1) AS n_fm
FROM tag_geography
WHERE security_id IN (SELECT security_id FROM principal_securities)
GROUP BY institution_id, quarter, inst_origin
