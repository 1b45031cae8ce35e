SELECT dataset, archive, member, record_key, max(row_ord) AS row_ord, count(*) AS n_rows FROM keyed WHERE record_key IS NOT NULL GROUP BY dataset, archive, member, record_key
