-- Roster rows of the configured week, with its week key.
cfg AS (SELECT week_key, week_start FROM week_config WHERE id = 1),
roster_scope AS (
    SELECT r.*, cfg.week_key FROM roster r JOIN cfg ON r.week_start = cfg.week_start
)
