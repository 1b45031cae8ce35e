SELECT block, fetched_at, tab, tab_ord, hidden AS all_hidden FROM tabs
QUALIFY row_number() OVER (PARTITION BY block, fetched_at ORDER BY (NOT hidden) DESC, tab_ord DESC) = 1
