SELECT archive, member, row_ord, record_id, person_id, role FROM oak_rows WHERE upper(role) = 'OBSERVER'
