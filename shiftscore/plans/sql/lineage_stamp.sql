SELECT archive, member, max(row_ord) AS row_ord, '20250115_120000' AS batch_id,
       archive || '::' || member AS source_file, TIMESTAMP '2025-01-15 12:00:00' AS loaded_at
FROM keyed WHERE dataset = 'findings' AND record_key IS NOT NULL
GROUP BY archive, member, record_key
