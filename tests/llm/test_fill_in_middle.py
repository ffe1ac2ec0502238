"""Texts with their middle moved against plain Python. All texts are made up for the tests."""

import re
from hashlib import sha256

from clickstream.llm.fill_in_middle import rearranged, restored
from pyspark.sql import functions as F

TEXTS = [
    None,
    "",
    "\n",
    "\n\n\n",
    "one line",
    "é\nü\n漢字\n𝄞",
    "with a marker <P>\nin it\n",
    "<\n<\n<",
    "a\r\nb\x0bc\n",
    "".join(f"line {i} é\n" * (i % 3) for i in range(3000)),
    "no line end " * 2000,
]


def expected(key, text, percent):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_at_line_ends_and_read_back(spark):
    rows = [(k, t, "clash") for k in (None, *range(12)) for t in TEXTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").coalesce(2)
    for percent in (100, 40):
        moved = docs.select("doc_id", "text", rearranged(F.col("text"), F.col("doc_id"), percent).alias("moved"))
        found = moved.withColumn("back", restored(F.col("moved.text"), F.col("moved.form"))).collect()
        assert len(found) == len(rows)
        for r in found:
            assert tuple(r.moved) == expected(r.doc_id, r.text, percent)
            assert r.back == (r.text or "")
    assert docs.limit(0).select(rearranged(F.col("text"), F.col("doc_id"))).collect() == []
