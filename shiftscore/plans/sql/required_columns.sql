SELECT h.block, h.fetched_at, sel.tab,
       list_filter(['NIK', 'SID', 'NAMA', 'JABATAN', 'DEPARTEMEN', 'LAYER', 'SENIN', 'SELASA', 'RABU', 'KAMIS', 'JUMAT', 'SABTU', 'MINGGU'], lambda n: NOT list_contains(h.names, n)) AS missing
FROM header h JOIN sel ON sel.block = h.block AND sel.fetched_at = h.fetched_at
WHERE len(list_filter(['NIK', 'SID', 'NAMA', 'JABATAN', 'DEPARTEMEN', 'LAYER', 'SENIN', 'SELASA', 'RABU', 'KAMIS', 'JUMAT', 'SABTU', 'MINGGU'], lambda n: NOT list_contains(h.names, n))) > 0
