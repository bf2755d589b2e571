"""Log templates against a plain recursive split."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from vigil.operators import templates
from vigil.schemas import TOPIC_RECORD

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SINCE = T0 + dt.timedelta(hours=5)


def plain_templates(records, since, max_branches):
    """Split groups recursively, place by place."""
    seen = {(r[3], r[4]): r for r in records if r[2] == "syslogs" and r[1] is not None and r[5] is not None}
    groups, found = {}, []
    for r in seen.values():
        tokens = re.split("[ \t\n\v\f\r]+", r[1].decode(errors="replace").strip(" \t\n\v\f\r"))
        tokens = ["<*>" if re.search("[0-9]", t) else t for t in tokens if t]
        groups.setdefault(len(tokens), []).append((tokens, r[5]))

    def split(messages, place):
        if place == len(messages[0][0]):
            times = [t for _, t in messages]
            found.append((" ".join(messages[0][0]), len(times), min(times), max(times), min(times) >= since))
            return
        parts = {}
        for tokens, at in messages:
            parts.setdefault(tokens[place], []).append((tokens, at))
        if len(parts) > max_branches:
            parts = {"<*>": [(t[:place] + ["<*>"] + t[place + 1:], at) for t, at in messages]}
        for part in parts.values():
            split(part, place + 1)

    for messages in groups.values():
        split(messages, 0)
    return sorted(found)


def found_rows(table):
    return sorted((r[0], r[1], r[2].astimezone(dt.timezone.utc), r[3].astimezone(dt.timezone.utc), r[4]) for r in table.collect())


@pytest.mark.parametrize("max_branches", [1, 4, 20])
def test_same_as_recursive_split(spark, max_branches):
    dice, records = random.Random(2), []
    words = ["login", "from", "user", "failed", "é", "<*>", "a1", "10.0.0.1", *[f"name{c}" for c in "abcdefgh"], *"pqrstuvwxyz"]
    for k in range(700):
        text = dice.choice([" ", "\t", " \n\v"]).join(dice.choices(words, k=dice.choice([1, 2, 3, 3, 4, 6])))
        records.append((None, text.encode(), "syslogs", 0, k, T0 + dt.timedelta(minutes=k), 0))
    records.append((None, b"a late line of five", "syslogs", 3, 0, SINCE, 0))
    odd = [b"", b"  \r\n", None, b"x" * 20000, b"\xff broken \xfe", b"7", b"one"]
    records += [(None, value, "syslogs", 1, k, T0, 0) for k, value in enumerate(odd)]
    records += [*records[:50], (None, b"no time", "syslogs", 2, 1, None, 0), (None, b"elsewhere", "audit", 2, 2, T0, 0)]
    table = spark.createDataFrame(records, TOPIC_RECORD)
    want = plain_templates(records, SINCE, max_branches)
    assert found_rows(templates.log_templates(table.repartition(5), SINCE, max_branches)) == want
    assert len({w[0] for w in want}) == len(want) and {w[4] for w in want} == {True, False}


def test_same_as_recursive_split_on_landed_records(spark, data_root):
    table = spark.read.schema(TOPIC_RECORD).parquet(f"{data_root}/odd/topic_records.parquet")
    since = dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)
    records = [(*r[:5], r[5] and r[5].astimezone(dt.timezone.utc), r[6]) for r in table.collect()]
    assert found_rows(templates.log_templates(table, since)) == plain_templates(records, since, 20)
