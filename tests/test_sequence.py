"""Change points over range partitions equal a sequential scan."""

import random

import pytest

from shiftscore.operators.sequence import change_points


def brute_force(rows):
    out, last = [], {}
    for key, o, v, c in sorted(rows, key=lambda r: (r[0], r[1])):
        if key not in last or last[key] != v:
            out.append([key, o, v, c])
        last[key] = v
    by_key = {}
    for r in out:
        by_key.setdefault(r[0], []).append(r)
    result = []
    for key, items in by_key.items():
        for i, (k, o, v, c) in enumerate(items):
            nxt = items[i + 1][3] if i + 1 < len(items) else None
            result.append((k, o, v, c, i + 1, nxt))
    return sorted(result, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("partitions", [None, 1, 3, 11])
def test_hot_key_split_over_partitions(spark, partitions):
    rnd = random.Random(partitions or 0)
    rows = []
    # One key holds most rows, with long runs and NULL values; a few small keys around it.
    for i in range(1500):
        v = rnd.choice(["OPEN", "OPEN", "OPEN", "CLOSED", None])
        rows.append(("hot", i, v, f"c{i}"))
    for k in ("a", "b", "z"):
        for i in range(rnd.randint(1, 30)):
            rows.append((k, i, rnd.choice(["X", "Y"]), f"{k}{i}"))
    df = spark.createDataFrame(rows, "k string, o int, v string, c string")
    if partitions is None:
        got = change_points(df, "k", ["o"], "v", "c")
    else:
        got = change_points(df, "k", ["o"], "v", "c", partitions=partitions)
    got = sorted((r.k, r.o, r.v, r.c, r.seq, r.next_carry) for r in got.collect())
    assert got == brute_force(rows)


@pytest.mark.parametrize("partitions", [1, 5])
def test_next_change_without_a_carry_is_the_next_change(spark, tmp_path, partitions):
    rows = [("k", 1, "A", "a"), ("k", 2, "B", None), ("k", 3, "C", "c")]
    spark.createDataFrame(rows, "k string, o int, v string, c string").write.parquet(str(tmp_path / "rows"))
    got = change_points(spark.read.parquet(str(tmp_path / "rows")), "k", ["o"], "v", "c", partitions=partitions)
    assert [r.next_carry for r in got.orderBy("o").collect()] == [None, "c", None]
