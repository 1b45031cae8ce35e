-- Roster rows of every week, each with the ISO week key of its start.
roster_scope AS (SELECT r.*, strftime(r.week_start, '%G-W%V') AS week_key FROM roster r)
