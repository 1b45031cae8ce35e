SELECT block, fetched_at, row_ord, v[1] AS nik, v[2] AS sid, v[3] AS nama, v[4] AS jabatan, v[5] AS departemen, v[6] AS layer, v[7] AS senin, v[8] AS selasa, v[9] AS rabu, v[10] AS kamis, v[11] AS jumat, v[12] AS sabtu, v[13] AS minggu FROM clean_named
