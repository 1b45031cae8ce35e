"""Small corpora for the tests; all texts, addresses and keys are made up."""

import random

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars int, "
           # Names that operators also use inside.
           "size long, score double, component long, row string, spans string, fp long")


def documents(spark, rows):
    """``rows`` are (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or ""), 1, 0.5, 2, "r", "s", 3) for r in rows]
    return spark.createDataFrame(full, COLUMNS).repartition(3)


def prose(seed, n_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(n_words))


def components(nodes, links):
    """Smallest reachable node per node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            if low[a] != least or low[b] != least:
                low[a] = low[b] = least
                changed = True
    return low


ODD_ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id"), (5, "é🎉 " * 3000)]
