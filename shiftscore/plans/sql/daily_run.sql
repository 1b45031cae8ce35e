SELECT recipient, CAST(row_number() OVER (PARTITION BY recipient ORDER BY file_name) AS INTEGER) AS seq,
       department, file_name, caption
FROM (SELECT DISTINCT regexp_replace(target, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS recipient FROM recipients) r
CROSS JOIN (SELECT department, 'SAFETY_' || replace(department, ' ', '_') || '.png' AS file_name, caption FROM caps) c
