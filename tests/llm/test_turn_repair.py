"""Repairs of conversations against a search over all edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest

from basinrisk.llm.turn_repair import lightest_repair, missing_reports, repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn int, role string, text string, key string, code string"


def every_repair(rows, inserts):
    """(cost, audit) of every edit of ``rows`` with up to ``inserts`` new turns that the grammar allows."""
    def go(i, left, roles, cost, audit):
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit
        if left:
            for r in "ua":
                yield from go(i, left - 1, roles + r, cost + 5, audit + "I")
        if i < len(rows):
            role, fault = rows[i]
            yield from go(i + 1, left, roles, cost + 2, audit + "D")
            if fault != "x":
                late = 5 * (fault == "t")
                yield from go(i + 1, left, roles + role, cost + late, audit + "K")
                for r in "ua":
                    yield from go(i + 1, left, roles + r, cost + late + 1, audit + "R")
    return go(0, inserts, "", 0, "")


def test_agenda_finds_the_least_of_all_repairs():
    kinds = [(r, f) for r in "sua-" for f in ".tx"]
    random.seed(4)
    cases = [c for n in range(3) for c in itertools.product(kinds, repeat=n)]
    cases += [tuple(random.choice(kinds[:6] + kinds) for _ in range(random.choice((3, 4, 5)))) for _ in range(150)]
    for rows in cases:
        assert lightest_repair("".join(map("".join, rows))) == min(every_repair(rows, 2)), rows


def test_long_conversations_need_no_long_comparisons():
    cost, audit = lightest_repair("u.u." * 50_000)
    assert (cost, audit) == (50_000, "KR" * 50_000)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "user", "How far?"), (1, 1, "assistant", "Two miles."), (1, 4, "user", "Thanks"),
            (2, 0, "system", "Be brief."), (2, 1, "assistant", "Hello."), (2, 1, "assistant", "Hello."),
            (3, 0, None, None), (3, None, "tool", "x."), (4, None, None, " \n"),
            (None, 1, "user", "No key."), (None, 2, "assistant", "None.  \n"),
            (5, 0, "user", "long " * 200_000 + "."), (5, 1, "assistant", "Right!")]
    return spark.createDataFrame([(*r, "k", "c") for r in rows], SCHEMA).repartition(3)


def test_reports_by_hand(turns):
    found = {r.conv_id: r for r in repair_report(turns).collect()}

    def of(key):
        r = found[key]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    assert of(1) == (2, 0, 0, 1, 0, 2, "KKD")
    assert of(2) == (0, 0, 1, 0, 2, 3, "RKD")
    assert of(3) == (0, 1, 0, 0, 1, 4, "DD")
    assert of(4) == (0, 1, 0, 0, 0, 2, "D")
    assert of(None) == (0, 0, 0, 0, 0, 0, "KK")
    assert of(5)[-1] == "KK"
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:How far?\nassistant:Two miles.").hexdigest()
    assert found[4].repaired_sha256 == hashlib.sha256().hexdigest()


def test_repaired_turns_are_what_the_report_hashes(turns):
    kept = {}
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: r.place):
        kept.setdefault(r.conv_id, []).append(r)
    for r in repair_report(turns).collect():
        edits = kept[r.conv_id]
        assert "".join(e.edit for e in edits) == r.audit
        lines = "\n".join(f"{e.role}:{e.text}" for e in edits if e.edit != "D")
        assert hashlib.sha256(lines.encode()).hexdigest() == r.repaired_sha256
        initials = "".join(e.role[0] for e in edits if e.edit != "D")
        assert re.fullmatch("(s?(ua)+)?", initials)


def test_empty_table_and_conversations_without_turns(spark, turns):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none).count() == 0 == repaired_turns(none).count()
    every = missing_reports(repair_report(none), turns)
    assert Counter((r.conv_id, r.cost, r.audit, r.repaired_sha256[:6]) for r in every.collect()) == Counter(
        (k, 0, "", "e3b0c4") for k in (1, 2, 3, 4, 5, None))
