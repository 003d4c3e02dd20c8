WITH layouts AS (${dump_layouts}) FROM (${fitted_fields})
