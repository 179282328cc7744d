SELECT entity_id, entity_proper_name, iso_country, entity_type, entity_sub_type FROM entity_master
