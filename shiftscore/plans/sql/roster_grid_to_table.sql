SELECT block, fetched_at, row_ord, raw[1] AS nik, raw[2] AS sid, raw[3] AS nama, raw[4] AS jabatan, raw[5] AS departemen, raw[6] AS layer, raw[7] AS senin, raw[8] AS selasa, raw[9] AS rabu, raw[10] AS kamis, raw[11] AS jumat, raw[12] AS sabtu, raw[13] AS minggu FROM raw_named
