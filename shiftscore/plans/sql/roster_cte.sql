-- Weekly roster from the workbook grid table (DuckDB dialect).
tabs AS (SELECT DISTINCT block, fetched_at, tab, tab_ord, hidden FROM roster_cells),
sel AS (
    SELECT block, fetched_at, tab, tab_ord FROM tabs
    QUALIFY row_number() OVER (PARTITION BY block, fetched_at
                               ORDER BY (NOT hidden) DESC, tab_ord DESC) = 1
),
lines AS (
    SELECT c.block, c.fetched_at, c.tab, c.row_ord, c.cells[1:17] AS cells
    FROM roster_cells c JOIN sel USING (block, fetched_at, tab, tab_ord)
),
clean_lines AS (
    SELECT *, list_transform(cells, lambda x: upper(regexp_replace(x,
              '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
              '', 'g'))) AS ucells
    FROM lines
),
hdr AS (
    SELECT block, fetched_at, count(DISTINCT row_ord) AS n_lines,
           min(row_ord) FILTER (WHERE list_contains(ucells, 'NIK')) AS header_ord
    FROM clean_lines GROUP BY block, fetched_at
),
header AS (
    SELECT h.block, h.fetched_at, h.header_ord, l.ucells AS names
    FROM hdr h JOIN clean_lines l
      ON l.block = h.block AND l.fetched_at = h.fetched_at AND l.row_ord = h.header_ord
    WHERE h.n_lines >= 2
),
header_status AS (
    SELECT *, list_contains(names, 'NIK') AND list_contains(names, 'SID') AND list_contains(names, 'NAMA') AND list_contains(names, 'JABATAN') AND list_contains(names, 'DEPARTEMEN') AND list_contains(names, 'LAYER') AND list_contains(names, 'SENIN') AND list_contains(names, 'SELASA') AND list_contains(names, 'RABU') AND list_contains(names, 'KAMIS') AND list_contains(names, 'JUMAT') AND list_contains(names, 'SABTU') AND list_contains(names, 'MINGGU') AS complete FROM header
),
raw_named AS (
    SELECT l.block, l.fetched_at, l.tab, l.row_ord, g.complete, [
               CASE WHEN list_contains(g.names, 'NIK') THEN l.cells[list_position(g.names, 'NIK')] END,
               CASE WHEN list_contains(g.names, 'SID') THEN l.cells[list_position(g.names, 'SID')] END,
               CASE WHEN list_contains(g.names, 'NAMA') THEN l.cells[list_position(g.names, 'NAMA')] END,
               CASE WHEN list_contains(g.names, 'JABATAN') THEN l.cells[list_position(g.names, 'JABATAN')] END,
               CASE WHEN list_contains(g.names, 'DEPARTEMEN') THEN l.cells[list_position(g.names, 'DEPARTEMEN')] END,
               CASE WHEN list_contains(g.names, 'LAYER') THEN l.cells[list_position(g.names, 'LAYER')] END,
               CASE WHEN list_contains(g.names, 'SENIN') THEN l.cells[list_position(g.names, 'SENIN')] END,
               CASE WHEN list_contains(g.names, 'SELASA') THEN l.cells[list_position(g.names, 'SELASA')] END,
               CASE WHEN list_contains(g.names, 'RABU') THEN l.cells[list_position(g.names, 'RABU')] END,
               CASE WHEN list_contains(g.names, 'KAMIS') THEN l.cells[list_position(g.names, 'KAMIS')] END,
               CASE WHEN list_contains(g.names, 'JUMAT') THEN l.cells[list_position(g.names, 'JUMAT')] END,
               CASE WHEN list_contains(g.names, 'SABTU') THEN l.cells[list_position(g.names, 'SABTU')] END,
               CASE WHEN list_contains(g.names, 'MINGGU') THEN l.cells[list_position(g.names, 'MINGGU')] END] AS raw
    FROM lines l JOIN header_status g ON l.block = g.block AND l.fetched_at = g.fetched_at
    WHERE l.row_ord > g.header_ord
),
clean_named AS (
    SELECT block, fetched_at, tab, row_ord, complete,
           list_transform(raw, lambda x: CASE WHEN regexp_replace(x, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('', 'nan', 'None') THEN NULL
                                             ELSE regexp_replace(x, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END) AS v
    FROM raw_named
),
named AS (SELECT * FROM clean_named WHERE complete),
roster_all AS (
    SELECT CAST(date_trunc('week', fetched_at) AS DATE) AS week_start, block, v[1] AS person_id,
           v[2] AS sid, v[3] AS name, v[4] AS job_title, v[5] AS department, v[6] AS layer,
           v[7] AS mon, v[8] AS tue, v[9] AS wed, v[10] AS thu, v[11] AS fri, v[12] AS sat,
           v[13] AS sun, tab AS source_tab, fetched_at AS updated_at, row_ord
    FROM named WHERE v[1] IS NOT NULL
),
roster AS (
    SELECT week_start, block, person_id, sid, name, job_title, department, layer,
           mon, tue, wed, thu, fri, sat, sun,
           CAST((mon IS NOT NULL)::INT + (tue IS NOT NULL)::INT + (wed IS NOT NULL)::INT
                + (thu IS NOT NULL)::INT + (fri IS NOT NULL)::INT + (sat IS NOT NULL)::INT
                + (sun IS NOT NULL)::INT AS INTEGER) AS absent_days,
           source_tab, updated_at
    FROM roster_all
    QUALIFY row_number() OVER (PARTITION BY week_start, block, person_id
                               ORDER BY updated_at DESC, row_ord DESC) = 1
)
