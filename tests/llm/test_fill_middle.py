"""Fill-in-the-middle texts against Python's regular expressions, word by word."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from lastmile.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts: nulls, empties, only space, marks and parts of marks, wide characters, a long one, repeated ids.
TEXTS = [None, "", " \n", "one", "a <P> b", "x<S>", "<M", "a < b <S", "é 😀   x  ", "$1 \\ $2 {3}", "w " * 300_000, "x" * 500_000]
ROWS = [(i, TEXTS[i % len(TEXTS)]) for i in range(240)] + [(7, "again and again"), (None, "no id at all"), (None, None)]


def expected(doc_id: int | None, text: str | None, percent: int) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", text, text, None, None
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", text, len(prefix), len(middle)
    return doc_id, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", text, len(prefix), len(middle)


@pytest.mark.parametrize("percent", [50, 100])
def test_parts_are_cut_reordered_and_restored(spark, percent):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in ROWS], "doc_id long, text string, form string").repartition(3)
    texts = fill_middle.fill_in_middle(docs, percent=percent)
    output, form = F.col("output"), F.col("form")
    got = texts.select("*", fill_middle.restored(output, form), *fill_middle.part_lengths(output, form)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((expected(i, t, percent) for i, t in ROWS), key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
